"""Ingest provider responses and agency files, and track their revisions."""
