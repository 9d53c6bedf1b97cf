"""Readers and writers for Parquet and JSON folders, CSV reports, catalog tables and databases."""
