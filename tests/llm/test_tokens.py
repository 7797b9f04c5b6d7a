"""Test BPE encoding, decoding and token counts against the tokenizers library."""

import os
import random
from pathlib import Path
from string import ascii_letters, digits

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfmill.llm import bpe, tasks
from shelfmill.llm.token_counts import count_tokens, find_frequent_pre_tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_multiset,
    documents,
    extra_columns_preserved,
)
from tests.support import make_df, physical_plan

EDGE_CASE_FRAGMENTS = [
    *"'' \n\tastdm1.é\xa0\x85\x1c\u2003²",
    "re",
    "ve",
    "ll",
    "aaaa",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=12
).map("".join)
deterministic_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


@deterministic_settings
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_encode_matches_reference_tokenizer_and_round_trips(tokenizer, ids_of, texts):
    encoded = tokenizer.encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(ids_of, texts))
    assert tokenizer.decode(encoded).to_pylist() == texts


@deterministic_settings
@given(st.lists(st.integers(90, 260) | st.integers(0, 50_300), max_size=10))
def test_decode_matches_reference_tokenizer(tokenizer, library, ids):
    decoded = tokenizer.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


@pytest.mark.parametrize(
    "alphabet", [ascii_letters, digits, "ACGT", "=-*#", "的一是不了人我在有他éжя"]
)
def test_long_word_encoding_matches_reference_tokenizer(tokenizer, ids_of, alphabet):
    texts = ["", "".join(random.Random(0).choices(alphabet, k=30_000)), "", alphabet[0]]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(map(ids_of, texts))


def test_long_word_encodes_in_few_merge_rounds(tokenizer, monkeypatch):
    calls, original_ranks = [], bpe.ByteBpe._ranks
    monkeypatch.setattr(
        bpe.ByteBpe, "_ranks", lambda *args: calls.append(1) or original_ranks(*args)
    )
    tokenizer.encode_words(
        pa.array(["".join(random.Random(0).choices(ascii_letters, k=100_000))])
    )
    assert len(calls) < 100


def test_dataframe_encode_decode_round_trip(
    spark, tokenizer, ids_of, rows, monkeypatch
):
    monkeypatch.setattr(tasks, "PORTION_BYTES", 1000)
    actual = bpe.decode(
        bpe.encode(documents(spark, rows), tokenizer), tokenizer, text_col="again"
    ).collect()
    assert as_multiset([row[:2] for row in actual]) == as_multiset(
        rows
    ) and extra_columns_preserved(actual, "ids")
    assert all(
        row.ids == ids_of(row.text) and row.again == (row.text or "") for row in actual
    )


def test_decode_skips_null_and_unknown_ids(spark, tokenizer, ids_of):
    ids_df = make_df(
        spark, [(None,), ([],), ([-1, None, *ids_of("word"), 10**6],)], "ids array<int>"
    )
    assert [row.text for row in bpe.decode(ids_df, tokenizer).collect()] == [
        "",
        "",
        "word",
    ]


def test_invalid_utf8_encodes_as_replacement_character(spark, tokenizer, ids_of):
    # The corrupt text is synthetic test data.
    corrupt_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert bpe.encode(corrupt_df, tokenizer).select("ids").first().ids == ids_of("a�b")


def test_rejects_non_byte_level_tokenizer(tokenizer):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.ByteBpe(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize(("table_size", "cache_size"), [(1 << 17, 1 << 19), (40, 30)])
def test_token_counts_are_exact_for_any_lookup_table_and_cache_size(
    spark, tokenizer, ids_of, rows, table_size, cache_size, monkeypatch
):
    monkeypatch.setattr(tasks, "PORTION_BYTES", 1000)
    docs = documents(spark, rows)
    frequent_pre_tokens = find_frequent_pre_tokens(docs, tokenizer, size=table_size)
    actual = count_tokens(
        docs, tokenizer, frequent_pre_tokens, cache_size=cache_size
    ).collect()
    assert len(frequent_pre_tokens) <= table_size and extra_columns_preserved(
        actual, "n_tokens"
    )
    assert as_multiset([(row.doc_id, row.n_tokens) for row in actual]) == as_multiset(
        [(n, len(ids_of(text))) for n, text in rows]
    )


def test_count_tokens_does_not_shuffle(spark, tokenizer):
    docs = make_df(spark, EDGE_CASE_ROWS, "doc_id long, text string")
    assert "Exchange" not in physical_plan(
        count_tokens(docs, tokenizer, pa.array([" the"]))
    )
