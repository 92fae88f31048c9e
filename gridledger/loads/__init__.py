"""Incremental table loads and spreadsheet ingestion."""
