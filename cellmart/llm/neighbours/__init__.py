"""Approximate nearest neighbour search with cross-polytope locality-sensitive hashing (LSH).

``cross_polytope`` implements the hash family. ``search`` tunes it, joins queries to buckets and
ranks the candidates by exact distance.
"""
