"""Audits, reports and curation aids computed from the catalogue."""
