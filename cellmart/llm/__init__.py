"""Operators that prepare text for training language models.

Each operator takes DataFrames and returns its full output: scores, groups, files, windows or token
IDs. ``queries`` runs them on a directory of tables. The warehouse does not depend on this package.
"""
