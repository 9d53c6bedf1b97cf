"""Data quality checks on the feeds and stores: failed requests and rejected, late or missing data."""
