"""Structured Streaming jobs for the live feed, downloaded files and intraday bars."""
