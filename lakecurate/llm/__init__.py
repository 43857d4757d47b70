"""Preparing text corpora for language-model training: dedup, filtering, packing and scoring."""
