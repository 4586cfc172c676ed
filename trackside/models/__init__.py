"""Spark ML models for the visit archive, trained and evaluated on a time-based split."""
