"""Operators that prepare text corpora and embeddings for training language
models: archives, near-duplicates, classifiers, secret scans, token counts,
mixing, packing and search.

Nothing else in the library imports this subpackage.
"""
