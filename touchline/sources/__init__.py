"""Readers, parsers and stored tables."""
