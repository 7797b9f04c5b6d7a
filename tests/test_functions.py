"""Tests for column functions. The malformed JSON and HTML inputs are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal
from urllib.parse import quote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfmill.functions import dates, json_text
from shelfmill.functions.language import is_usable, winning_score
from shelfmill.functions.markup import plain_text, unescape
from shelfmill.functions.numbers import parse_id, parse_price
from shelfmill.functions.text import strip, bigrams, words
from shelfmill.functions.urls import percent_encode
from tests.brute_force.values import is_english, load
from tests.odd_tables import (
    INVALID_JSON_OBJECTS,
    EDGE_CASE_JSON_ELEMENTS,
    malformed_variants,
)
from tests.support import canonical

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e9, 1e9)
    | st.text('{}[]",\\é🎮1\n', max_size=5),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text("ab.", max_size=2), children, max_size=3),
    max_leaves=8,
)
batch_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def apply_column_function(spark, function, values, sql_type="string"):
    input_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(values).cast(f"array<{sql_type}>"))
    )
    return [row[0] for row in input_df.select(function(F.col("col"))).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (strip, {"\xa0\t a b　\n": "a b", " ": "", "​x": "​x"}),
        (
            lambda text: bigrams(words(text)),
            {"A, 2 twö\nB": ["a twö", "twö b"], "one": [], "": []},
        ),
        (
            parse_id,
            {
                "007": 7,
                "9" * 18: 10**18 - 1,
                "9" * 19: None,
                "1\n": None,
                "+1": None,
                "٣": None,
            },
        ),
        (
            parse_price,
            {
                "Free": 0.0,
                "1,299.00": 1299.0,
                "free": None,
                "9.": None,
                "1e2": None,
                "NaN": None,
            },
        ),
        (
            winning_score,
            {
                "The end of it": 3,
                "in": None,
                "the der": None,
                "1234": None,
                "éthe the": 1,
            },
        ),
        (
            is_usable,
            {
                "the the it": False,
                "the the it!": True,
                "the 🎮🎮🎮🎮🎮🎮": False,
                None: False,
            },
        ),
        (
            plain_text,
            {
                "a<br>b&nbsp;&amp;lt;": "a b &lt;",
                "a<style>b": "a",
                "1 <2": "1 <2",
                None: None,
            },
        ),
        (json_text.one_line, {'{\r\n  "a": "b  c\\n"\n}\n': '{"a": "b  c\\n"}'}),
        (
            json_text.id_texts,
            {
                '[1, "a", 1.0, null, [2]]': ["1", "a"],
                "[]": [],
                "[1] [2]": None,
                "{}": None,
            },
        ),
        (
            dates.parse_release_date,
            {
                "4 MAR, 2021": date(2021, 3, 4),
                "Q4 1999": date(1999, 10, 1),
                "Feb 30, 2020": None,
                "2100": None,
            },
        ),
    ],
)
def test_known_values(spark, function, cases):
    assert apply_column_function(spark, function, list(cases)) == list(cases.values())


def test_is_usable_supports_other_languages(spark):
    texts = ["Das ist der Hit", "It is the hit"]
    assert apply_column_function(
        spark, lambda text: is_usable(text, "de", longer_than=3), texts
    ) == [True, False]


def test_percent_encode_matches_urllib_quote(spark):
    texts = ["".join(map(chr, range(1, 128))), "é🎮", "%2F+"]
    assert apply_column_function(spark, percent_encode, texts) == list(
        map(quote, texts)
    )


def test_unescape_handles_overlong_numeric_entities():
    assert unescape(f"&#{'9' * 5000};&#{'0' * 5000}65;") == "�A"


def test_is_object_accepts_only_a_single_complete_json_object(spark):
    invalid_texts = [
        *malformed_variants('{"a": [1]}'),
        *INVALID_JSON_OBJECTS,
        '{"a": 01}',
        '{"a": "\t"}',
        '{"a": "\\x"}',
        "{},{}]",
        None,
    ]
    assert not any(apply_column_function(spark, json_text.is_object, invalid_texts))
    assert all(
        apply_column_function(
            spark, json_text.is_object, ["{}", ' \n{"a": 1, "a": {}}\r\n']
        )
    )


@batch_settings
@given(
    st.lists(
        st.tuples(JSON_VALUES, st.integers(0, 30), st.text('{}[]",:1 ', max_size=2)),
        min_size=40,
    )
)
def test_json_validation_matches_standard_library(spark, mutations):
    documents = [
        (json.dumps(value), offset, replacement)
        for value, offset, replacement in mutations
    ]
    texts = [
        text[:offset] + replacement + text[offset + 1 :]
        for text, offset, replacement in documents
    ]
    assert apply_column_function(spark, json_text.is_object, texts) == [
        load(text, dict) is not None for text in texts
    ]
    assert apply_column_function(spark, json_text.is_array, texts) == [
        load(text, list) is not None for text in texts
    ]


@batch_settings
@given(st.lists(st.lists(JSON_VALUES, max_size=3), min_size=15))
def test_elements_preserves_values_and_types(spark, arrays):
    arrays = [*arrays, EDGE_CASE_JSON_ELEMENTS]
    actual = apply_column_function(
        spark, json_text.elements, list(map(json.dumps, arrays))
    )
    assert canonical([list(map(json.loads, texts)) for texts in actual]) == canonical(
        arrays
    )


def test_elements_preserves_duplicate_keys_and_numeric_precision(spark):
    arrays = [
        '["abc", {"k": 1, "k": 2}]',
        '[{"a": 1.10000000000000000001}, {"b": [1e400, -2.5E-400, "3.5", ":", "1.5:"]}]',
        '[1.10000000000000000001, 123456789012345678901234567890, ":", "", "\\"1.5\\\\", true, null]',
    ]

    def parse_lossless(text):
        return json.loads(text, parse_float=Decimal, object_pairs_hook=tuple)

    bodies = [f'{{"x": 1, "x": 2, "reviews": {array}}}' for array in arrays]
    actual = apply_column_function(
        spark, lambda body: json_text.elements(body, "reviews"), bodies
    )
    assert [list(map(parse_lossless, texts)) for texts in actual] == list(
        map(parse_lossless, arrays)
    )


@batch_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"THE in a der de la une é 7 , ß".split(), " ", " "])
        ),
        min_size=40,
    )
)
def test_language_detection_matches_reference_implementation(spark, token_lists):
    texts = ["".join(tokens).ljust(11) for tokens in token_lists]
    assert apply_column_function(spark, is_usable, texts) == list(
        map(is_english, texts)
    )


def test_timestamps_in_session_time_zone_dst_gap_are_not_shifted(spark):
    def apply_date_functions(timestamp_col):
        return F.struct(
            dates.truncate_to_hour("col"),
            dates.from_instant(dates.to_instant(timestamp_col)),
            dates.whole_seconds_between(
                F.lit("2024-03-10").cast("timestamp_ntz"), timestamp_col
            ),
        )

    timestamp = datetime(2024, 3, 10, 2, 30, 0, 999999)
    assert apply_column_function(
        spark, apply_date_functions, [str(timestamp)], "timestamp_ntz"
    ) == [(datetime(2024, 3, 10, 2), timestamp, 9000)]
