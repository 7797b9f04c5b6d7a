"""Helpers for array columns of names, ids and key-value entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmill.functions.binding import let
from shelfmill.functions.numbers import parse_id


def distinct_names(names: Column | str) -> Column:
    """Return the distinct non-empty names in their original order, or an empty array for null input."""
    return F.coalesce(
        F.array_distinct(F.filter(names, lambda name: name != "")), F.array()
    )


def parse_valid_ids(id_strings: Column | str) -> Column:
    """Parse ids to bigint, dropping invalid ones and keeping duplicates. Null input gives an empty array."""
    return F.coalesce(F.array_compact(F.transform(id_strings, parse_id)), F.array())


def slice_after(items: Column | str, position: Column) -> Column:
    """Return the elements after a zero-based position."""
    return F.slice(items, position + 2, F.size(items))


def deduplicate_by_key(entries: Column) -> Column:
    """Deduplicate an array of ``key``/``value`` structs, keeping the last entry for each key."""
    return let(
        entries,
        lambda items: F.filter(
            items,
            lambda entry, pos: ~F.array_contains(
                slice_after(items["key"], pos), entry["key"]
            ),
        ),
    )
