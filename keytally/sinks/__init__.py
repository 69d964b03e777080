"""Sinks: keyed messages to folders or topics, and idempotent batch outputs."""
