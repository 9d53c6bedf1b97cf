"""Serve searches from landed data instead of querying the upstream services again."""
