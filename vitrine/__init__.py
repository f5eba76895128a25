"""Vitrine turns nested collection-catalogue records into analysis-ready tables on Spark."""

__version__ = "0.1.0"
