"""Ingest raw log objects and lines into the warehouse as typed entries."""
