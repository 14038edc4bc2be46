"""Graph algorithms on edge tables with ``src`` and ``dst`` columns, plus ``weight`` for weighted algorithms.

An *edge* is undirected and stored once. An *arc* is one direction of an edge.
"""
