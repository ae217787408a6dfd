"""Structured Streaming jobs that keep order analyses current as files land."""
