"""Structured Streaming jobs: dose and report tables processed as they arrive."""
