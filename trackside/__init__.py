"""Trackside: batch and streaming analytics for rail stop-monitoring feeds, on PySpark."""

__version__ = "0.1.0"
