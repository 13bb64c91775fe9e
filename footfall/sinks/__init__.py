"""Data sinks: Parquet tables and text directories with retry-safe writes."""
