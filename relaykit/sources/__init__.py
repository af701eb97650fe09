"""Readers for the keyed log exports and for text files."""
