"""Structured Streaming jobs that keep ratings and tags up to date."""
