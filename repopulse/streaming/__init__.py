"""Structured Streaming jobs that keep the metrics current as activity arrives."""
