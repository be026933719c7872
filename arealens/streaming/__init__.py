"""Structured Streaming forms of collection, loading and monitoring."""
