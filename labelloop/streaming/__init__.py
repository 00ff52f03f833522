"""Structured Streaming versions of the routing, metrics and trigger jobs."""
