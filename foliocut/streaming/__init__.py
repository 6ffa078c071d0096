"""Structured Streaming jobs for ingestion and for the downstream tables built from its feeds."""
