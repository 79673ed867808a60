"""Data quality checks for provider and box feeds."""
