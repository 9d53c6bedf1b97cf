"""Parsing and validation of raw pages and records from the GIF and listing feeds."""
