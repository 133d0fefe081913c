"""Structured Streaming jobs over landed files, exactly once across restarts."""
