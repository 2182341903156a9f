"""Continuous ingestion of landed trip files with Structured Streaming."""
