"""Structured Streaming jobs: routers, bounded drains, per-batch hooks and monitors."""
