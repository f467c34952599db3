"""Structured Streaming jobs that keep the stored panel and the national latest row current."""
