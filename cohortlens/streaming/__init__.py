"""Structured Streaming jobs that keep the case counts, snapshots and impact tables current."""
