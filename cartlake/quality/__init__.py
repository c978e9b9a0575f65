"""Data quality checks that block or report invalid data."""
