"""Structured Streaming jobs that keep counts, features and the quarantine current as files land."""
