"""Structured Streaming ingest of click messages and publishing of encoded clicks."""
