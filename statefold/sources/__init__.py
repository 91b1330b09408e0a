"""Readers and writers for AUT text, static tables and incrementally updated tables."""
