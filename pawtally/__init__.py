"""Spark jobs that load pet-listing and GIF feeds into keyed tables and report on them."""

__version__ = "0.1.0"
