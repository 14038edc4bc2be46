"""Audience analysis for newly acquired devices: preference prediction from vendor tags and ad creative quality."""
