"""Structured Streaming jobs: extract files arriving over time."""
