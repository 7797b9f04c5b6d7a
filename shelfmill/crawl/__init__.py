"""Crawl logic, implemented as DataFrame transformations. Nothing in this package writes to the lake."""
