"""Streaming jobs, run to completion over stored tables."""
