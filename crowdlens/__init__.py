"""Audience, risk and identity analytics for a live-streaming app, as PySpark jobs."""
