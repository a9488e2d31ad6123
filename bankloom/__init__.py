"""Fetch, land, load, enrich and analyse bank data with PySpark."""

__version__ = "0.3.0"
