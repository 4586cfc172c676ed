"""Readers and writers for input tables, message topics, templates and published tables."""
