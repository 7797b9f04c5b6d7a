"""Brute-force Python reference implementations of the queries. They share no code with the library."""

from tests.brute_force import catalog, files, listings, pages, reviews
from tests.brute_force.values import EXPECTED

__all__ = ["EXPECTED", "catalog", "files", "listings", "pages", "reviews"]
