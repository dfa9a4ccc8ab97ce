"""Preparation of text corpora for language-model training: filters, dedup, tokens, scores."""
