"""Test helpers: small input datasets and row-by-row reference implementations."""
