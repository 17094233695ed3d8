"""Restart-safe streaming jobs, per-key state functions, sinks and merges."""
