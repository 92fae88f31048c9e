"""Input readers for Parquet files, catalog tables, databases and spreadsheets."""
