"""Structured Streaming jobs: continuous fact loads and running collections."""
