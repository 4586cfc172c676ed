"""Streaming job builders. Each takes a stream and a workspace and returns a runnable job."""
