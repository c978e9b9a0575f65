"""Analytical reports beyond the dashboard indicators. Each job takes a raw export folder or a lake root."""
