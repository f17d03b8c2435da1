"""Operators for preparing text corpora: tokens, duplicates, scores, mixes and searches."""
