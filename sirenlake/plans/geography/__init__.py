"""Geospatial analysis of call locations."""
