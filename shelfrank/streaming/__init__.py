"""Structured Streaming jobs that consume the judgment feed."""
