"""Structured Streaming jobs for the message stream."""
