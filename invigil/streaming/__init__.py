"""Structured Streaming jobs: frames scored as they arrive, and per-exam reports kept current."""
