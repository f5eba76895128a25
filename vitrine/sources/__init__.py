"""Readers for Parquet tables, plain files and JSON Lines."""
