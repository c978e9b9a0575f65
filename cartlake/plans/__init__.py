"""Pipeline stages, from raw file ingestion to the dashboard views."""
