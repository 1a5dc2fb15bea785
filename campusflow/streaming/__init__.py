"""Structured Streaming: landing feeds and keeping the report current."""
