"""Data sources: Parquet tables, text and CSV files, and message topics."""
