"""Test repeated-passage removal against an in-memory index of all sliding windows."""

import random
from itertools import groupby

import pytest

from shelfmill.llm import tasks
from shelfmill.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import as_multiset, documents, extra_columns_preserved, words


def check(actual, rows, width):
    def sliding_windows(text):
        tokens = words(text)
        return [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]

    def nulls_last_key(doc_id):
        return float("inf") if doc_id is None else doc_id

    min_id_by_window = {}
    for doc_id, text in sorted(rows, key=lambda row: -nulls_last_key(row[0])):
        min_id_by_window |= dict.fromkeys(sliding_windows(text), nulls_last_key(doc_id))

    assert as_multiset([row[:2] for row in actual]) == as_multiset(
        rows
    ) and extra_columns_preserved(actual, "cleaned")
    for row in actual:
        starts = [
            start
            for start, window in enumerate(sliding_windows(row.text))
            if min_id_by_window[window] < nulls_last_key(row.doc_id)
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(words(row.text))), removed.__contains__
            )
            if is_removed
        ]
        assert words(row.cleaned.text) == [
            word
            for position, word in enumerate(words(row.text))
            if position not in removed
        ]
        assert row.cleaned[1:] == (
            len(words(row.text)),
            len(removed),
            [(span[0], span[-1] + 1) for span in spans],
        )
        assert removed or row.cleaned.text == (row.text or "")


def test_removes_only_windows_seen_in_a_lower_doc_id(spark, rows):
    check(remove_repeated_passages(documents(spark, rows)).collect(), rows, 13)


@pytest.mark.parametrize(
    ("width", "passes", "portion_bytes"), [(4, 1, 1 << 20), (5, 3, 200)]
)
def test_merges_overlapping_spans_for_any_batch_size_and_pass_count(
    spark, width, passes, portion_bytes, monkeypatch
):
    monkeypatch.setattr(tasks, "PORTION_BYTES", portion_bytes)
    rng = random.Random(width)
    rows = [
        (rng.randrange(50), " ".join(rng.choices("abcA", k=rng.randrange(30))))
        for _ in range(60)
    ]
    check(
        remove_repeated_passages(
            documents(spark, rows), window_words=width, passes=passes
        ).collect(),
        rows,
        width,
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b"), (2, " x\n\na  b\ty\nz a b\n"), (3, "\na b ")]
    cleaned_df = remove_repeated_passages(
        documents(spark, rows), window_words=2, passes=1
    )
    assert as_multiset(cleaned_df.select("doc_id", "cleaned.text")) == as_multiset(
        [(1, "a b"), (2, " x\n\ny\nz"), (3, "")]
    )
