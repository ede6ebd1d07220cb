"""Readers and writers: stored tables, datasets and frame sources."""
