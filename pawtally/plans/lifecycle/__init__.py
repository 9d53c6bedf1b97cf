"""Listing and GIF history across fetches, which the final tables (one row per key) do not keep."""
