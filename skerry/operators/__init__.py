"""Graph operators. They take and return DataFrames, and never modify the session configuration.

Column names are consistent throughout: edges are ``(src, dst)``, adjacency entries ``(node, nbr)`` and
labels ``(node, component)``.
"""
