"""Detect benchmark items in training documents using BM25 retrieval and an overlap check."""
