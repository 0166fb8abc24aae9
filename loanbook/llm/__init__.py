"""Preparation of language-model training data: cleaning, de-duplicating and packing text."""
