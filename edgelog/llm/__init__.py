"""Prepare text corpora for language model training: archive, filter, deduplicate and tokenize."""
