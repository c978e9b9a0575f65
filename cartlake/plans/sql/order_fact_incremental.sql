SELECT DISTINCT ON (order_id) * EXCLUDE (exported_at) FROM fact_versions ORDER BY exported_at DESC NULLS LAST
