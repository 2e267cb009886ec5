"""Structured Streaming jobs over review feed files as they land."""
