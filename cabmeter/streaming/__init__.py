"""Structured Streaming jobs on the live feed of trip messages."""
