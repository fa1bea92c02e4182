"""Incremental counters over export files as they arrive."""
