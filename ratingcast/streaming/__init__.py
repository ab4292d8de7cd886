"""Structured Streaming versions of the ingestion, scoring and upkeep jobs."""
