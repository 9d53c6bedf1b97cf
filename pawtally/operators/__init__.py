"""Reusable, domain-independent DataFrame transformations."""
