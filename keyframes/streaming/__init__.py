"""Structured Streaming jobs that keep keyed tables and aggregates current, restart-safe."""
