"""Graph algorithms for link analysis.

A graph is an edge DataFrame with columns ``src`` and ``dst``. Edges are undirected: each row
represents both directions, which halves the rows shuffled in joins.
"""
