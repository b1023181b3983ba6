"""Structured Streaming: landing the topic in the append-only Bronze table."""
