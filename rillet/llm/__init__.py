"""Preparation of text for training language models: cleaning, deduplication, scoring, packing."""
