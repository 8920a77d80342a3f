"""Structured Streaming jobs over arriving itinerary and post files."""
