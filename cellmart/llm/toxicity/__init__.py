"""Toxicity scoring with weak supervision.

``voters`` defines the lexicon- and pattern-based labelling functions, ``label_model`` estimates
their accuracies and dependencies, and ``classifier`` trains a linear model on the resulting
probabilistic labels and uses it to score documents.
"""
