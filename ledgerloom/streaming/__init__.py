"""Structured Streaming ingest of the rental source."""
