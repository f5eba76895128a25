"""Detect near-duplicate documents using an LSH forest over MinHash signatures."""
