"""Structured Streaming jobs over detector output and decoded frames."""
