"""Test the array helpers against pure Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmill.llm import frequent, ragged, strings, totals
from shelfmill.llm.groups import UnionFind
from tests.llm.corpus import find_components, documents, generate_text, words

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(st.lists(st.text("aB \t\n\x0b\x0c\r\x1c\x85\xa0É\x00", max_size=20), min_size=1))
def test_words_are_split_lowercased_and_hashed_bytewise(texts):
    tokens, offsets = strings.split_words(pa.array(["skipped", *texts])[1:], lower=True)
    assert ragged.to_arrow(tokens, offsets).to_pylist() == [
        words(text, lower=True) for text in texts
    ]
    pairs = set(zip(tokens.to_pylist(), strings.hash_strings(tokens)))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@deterministic_settings
@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_batch_slices_cover_each_list_once_and_are_bounded(lengths, batch_size):
    batches = [
        lengths[batch_slice]
        for batch_slice in ragged.iter_batch_slices(
            ragged.lengths_to_offsets(np.array(lengths, int)), batch_size
        )
    ]
    assert sum(batches, []) == lengths and all(
        batch and sum(batch[:-1]) < batch_size for batch in batches
    )


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 24), st.integers(0, 24)), max_size=40))
def test_union_find_root_is_smallest_node_in_component(edges):
    union_find = UnionFind(25)
    for batch in (edges[:10], edges[10:]):
        union_find.link(*np.array(batch, int).reshape(-1, 2).T)
    components = find_components(
        range(25), lambda u, v: (u, v) in edges or (v, u) in edges
    )
    assert union_find.roots().tolist() == list(map(min, components))


def test_frequent_strings_and_counts_use_multilevel_tree_aggregation(
    spark, monkeypatch
):
    for module in (frequent, totals):
        monkeypatch.setattr(module, "_FAN_IN", 2)
    rows = [(n, generate_text(n, 100)) for n in range(30)]
    texts_df = documents(spark, rows).select("text").repartition(3)
    most_common = Counter(word for _, text in rows for word in words(text)).most_common(
        10
    )
    actual = frequent.find_frequent_strings(
        texts_df, lambda batch: strings.split_words(batch)[0], size=10, max_bytes=9
    )
    assert set(actual.to_pylist()) == set(dict(most_common))

    def count_bytes(counts, batch):
        np.add.at(counts["bytes"], strings.to_bytes(batch["text"])[0], 1)

    aggregated = totals.aggregate_counts(
        texts_df, count_bytes, unused=20_000, bytes=256
    )
    assert aggregated["bytes"][ord(" ")] == 30 * 99 and not aggregated["unused"].any()


def test_packed_counts_round_trip_at_integer_type_boundaries():
    for value in (
        sign * (1 << bits) + offset
        for bits in (0, 7, 15, 31, 62)
        for sign in (1, -1)
        for offset in (-1, 0)
    ):
        for counts in ([value], [value, 0], [value, -1]):
            assert (
                totals._unpack_counts(totals._pack_counts(np.array(counts))).tolist()
                == counts
            )
