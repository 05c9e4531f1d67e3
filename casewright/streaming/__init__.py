"""Structured Streaming ingestion of landing files and feed rows."""
