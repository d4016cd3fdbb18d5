"""Structured Streaming jobs over landing folders of release and forecast files."""
