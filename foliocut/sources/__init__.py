"""Data sources and sinks: folders, file stores and Parquet tables."""
