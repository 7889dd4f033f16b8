"""Data sources and sinks: Parquet tables, rating text files, message topics and result tables."""
