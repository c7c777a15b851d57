"""Operators for preparing language-model training data: tokenising, near-duplicate and
repeated-passage detection, quality and privacy filters, decontamination, vector search."""
