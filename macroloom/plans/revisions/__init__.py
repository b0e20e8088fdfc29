"""Revision analysis and point-in-time views of published observations."""
