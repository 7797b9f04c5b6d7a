"""Catalog and review reports, implemented as DataFrame transformations."""
