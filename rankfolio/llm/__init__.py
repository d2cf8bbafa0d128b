"""Preparation of text corpora for language-model training: archives, filtering, de-duplication, scoring, packing."""
