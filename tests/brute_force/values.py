"""Value parsing and table helpers shared by the reference implementations."""

import json
import re
from collections import defaultdict

EXPECTED = {}

WORD_LISTS = [
    "the of and to a in is that it for".split(),
    "der die und in den von zu das mit sich".split(),
    "de la que el en y los se del las".split(),
    "de la le et les des en un du une".split(),
]


def expected(function):
    """Register a function that computes, from the input tables, the expected rows of the query with the same name."""
    EXPECTED[function.__name__] = function
    return function


def _refuse(constant):
    raise ValueError(constant)


def load(text, expected_type=dict):
    try:
        value = json.loads(text, parse_constant=_refuse)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, expected_type) else None


def get_json_field(value, key, expected_type=None):
    field_value = value.get(key) if isinstance(value, dict) else None
    return (
        field_value
        if expected_type is None or type(field_value) is expected_type
        else None
    )


def to_id(value):
    return (
        int(value)
        if type(value) in (int, str) and re.fullmatch("[0-9]{1,18}", str(value))
        else None
    )


def parse_ids(values):
    return [
        parsed_id for parsed_id in map(to_id, values or []) if parsed_id is not None
    ]


def to_price(text):
    if text == "Free":
        return 0.0
    digits = (text or "").replace(",", "")
    return float(digits) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", digits) else None


def names(values):
    return set(filter(None, values or []))


def words(text):
    return "".join(
        character if character.isalpha() else " " for character in text.lower()
    ).split()


def is_english(text):
    if text is None or len(text) <= 10:
        return False
    tokens = words(text)
    english_count, *other_counts = (
        sum(token in stopwords for token in tokens) for stopwords in WORD_LISTS
    )
    return english_count > max(other_counts)


def grouped(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def distinct(rows, *keys):
    return [group[0] for group in grouped(rows, *keys).values()]


def get_latest_records(rows, key, timestamp_col):
    return [
        max(versions, key=lambda row: row[timestamp_col])
        for versions in grouped(rows, key).values()
    ]


def current_apps(tables):
    return get_latest_records(tables.app_contents, "appid", "crawled_at")


def current_reviews(tables):
    return get_latest_records(tables.user_reviews, "review_id", "fetched_at")


def get_manifest_ids(tables, manifest):
    return {row["appid"] for row in tables.id_manifests if row["manifest"] == manifest}
