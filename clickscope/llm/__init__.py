"""Preparation of text corpora for training language models: duplicates, quality, privacy, mixing, packing."""
