"""Structured Streaming: landing-folder and synthetic sources, stateful counts, idempotent sinks."""
