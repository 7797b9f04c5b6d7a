"""Helpers for building request URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacements that convert Spark's form encoding to percent-encoding.
_FORM_TO_PERCENT = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}


def percent_encode(text: Column) -> Column:
    """Encode every UTF-8 byte as ``%XX``, except ASCII letters, digits and ``_.-~/``."""
    encoded = F.url_encode(text)
    for form_encoded, percent_encoded in _FORM_TO_PERCENT.items():
        encoded = F.replace(encoded, F.lit(form_encoded), F.lit(percent_encoded))
    return encoded
