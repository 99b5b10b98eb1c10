"""Structured Streaming jobs: landed close files and the trade feed."""
