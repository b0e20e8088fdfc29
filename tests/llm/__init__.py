"""Tests for the corpus and embedding operators."""
