SELECT * EXCLUDE (exported_at) FROM fact_versions WHERE exported_at IS NULL
