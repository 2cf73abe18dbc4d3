"""Analytical reports on retention, data quality, distributions and buyer segments."""
