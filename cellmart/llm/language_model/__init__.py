"""Text scoring with a corpus-wide n-gram model, represented as a weighted backoff automaton.

The model grows with the corpus, so it is never collected on one node. ``ngrams`` extracts the
n-grams of a block of texts, ``counts`` aggregates their counts across blocks, ``automaton`` builds
and traverses the part of the automaton reachable from a block, and ``scoring`` runs the pipeline.
"""
