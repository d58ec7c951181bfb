"""Structured Streaming jobs over broker message streams and their sinks."""
