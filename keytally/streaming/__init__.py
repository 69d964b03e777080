"""Structured Streaming jobs: the same operators on live input."""
