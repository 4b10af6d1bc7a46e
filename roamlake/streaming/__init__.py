"""Structured Streaming jobs that keep tables correct despite late or duplicate events."""
