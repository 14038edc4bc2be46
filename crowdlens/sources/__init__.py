"""Data sources and sinks: source tables, published tables, files and scratch space."""
