"""Structured Streaming jobs that consume the link change feed."""
