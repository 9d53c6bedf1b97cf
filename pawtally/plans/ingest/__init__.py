"""Ingest jobs that load landed feed data through staging into the target tables."""
