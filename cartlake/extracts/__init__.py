"""Intermediate pipeline results as standalone tables, for tracing a dashboard metric back to its source rows."""
