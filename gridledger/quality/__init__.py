"""Data quality checks for records that the refresh drops, duplicates or does not validate."""
