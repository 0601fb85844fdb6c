"""Structured Streaming jobs: menu prices and prospect encoding."""
