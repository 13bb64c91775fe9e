"""Data sources: Parquet tables, text logs and message topics."""
