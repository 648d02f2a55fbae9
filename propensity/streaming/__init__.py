"""Structured Streaming jobs that keep current tables, rollups and scores up to date."""
