"""Readers for exported tables, landing directories and gzipped log objects."""
