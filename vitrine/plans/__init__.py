"""Transformations from catalogue records to the normalized, star schema and serving models."""
