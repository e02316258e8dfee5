"""Preparation of text corpora for language-model training: scoring, cleaning, near-copies, packing."""
