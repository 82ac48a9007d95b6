"""Catalog-wide analyses beyond the top-ten reports."""
