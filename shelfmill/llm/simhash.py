"""Near-duplicate text detection with SimHash, matched on single-wildcard signatures.

If fingerprints differ in at most ``k`` bits and are split into ``k // 2 + 1`` segments, some segment differs
in at most one bit, and so has an equal variant with one bit masked out (Zhang et al., "HmSearch", 2013).

Identical fingerprints are deduplicated before matching. Variants are indexed per distinct segment value, so
their equi-join has at most two rows per key. Fingerprints with matching values form a bucket, which is verified
pairwise and emits at most one edge per member. Oversized buckets skip pairwise comparison: the same search is
run recursively within them, on the bits outside their segment.

The joins use merge hints to force a shuffle. Spark estimates the size of exploded rows from their narrow source
file, and would otherwise collect millions of variants to the driver to broadcast them.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfmill.llm import ragged, strings
from shelfmill.llm.groups import UnionFind, with_component_min
from shelfmill.llm.selection import ROW_KEY, row_key, select_rows_by_keys
from shelfmill.llm.tasks import map_texts
from shelfmill.llm.texts import select_id_and_text
from shelfmill.operators.frames import lookup
from shelfmill.scratch import materialize

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words, text_offsets = strings.split_words(texts, lower=True)
    n_words = np.diff(text_offsets)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = n_words - widths + (n_words > 0)
    starts = ragged.concat_ranges(text_offsets[:-1], n_shingles)
    widths = np.repeat(widths, n_shingles)
    shingles = ragged.to_arrow(
        words.take(ragged.concat_ranges(starts, widths)),
        ragged.lengths_to_offsets(widths),
    )
    shingle_bytes = pc.binary_join(shingles.cast(pa.list_(pa.binary())), b" ").to_numpy(
        zero_copy_only=False
    )
    return (
        np.fromiter(
            map(xxh64_intdigest, shingle_bytes, repeat(_SEED)),
            "<u8",
            len(shingle_bytes),
        ),
        n_shingles,
    )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the full text as a signed long.

    A bit is set if it is set in the XXH64 of more than half of the word shingles, after ASCII lowercasing. A text
    shorter than ``shingle_words`` is a single shingle; a null, empty or blank text has fingerprint 0.
    """

    def compute_simhash(texts: pa.Array) -> pa.Array:
        hashes, n_shingles = _hash_shingles(texts, shingle_words)
        bin_offsets = np.repeat(256 * np.arange(len(texts)), n_shingles)
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ _BYTE_TO_BITS
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        bits = np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        return pa.array(bits.view("<i8").ravel())

    return map_texts(compute_simhash, "long", text)


def _explode_segments(entries: DataFrame, n_segments: int, width: int) -> DataFrame:
    """Return one row per entry and segment, with its comparison ``scope``, ``value`` and remaining ``bits``."""
    bits = F.col("bits")

    def low_bits(value: Column, n: int) -> Column:
        return value.bitwiseAND(F.lit((1 << n) - 1 if n < 64 else -1).cast("long"))

    def build_segment(index: int) -> Column:
        start = index * width
        high_bits = F.shiftrightunsigned(
            F.shiftrightunsigned(bits, start + width - 1), 1
        )
        return F.struct(
            F.xxhash64("bucket", F.lit(index)).alias("scope"),
            low_bits(F.shiftrightunsigned(bits, start), width).alias("value"),
            F.shiftleft(high_bits, start)
            .bitwiseOR(low_bits(bits, start))
            .alias("bits"),
        )

    return entries.select(
        "node", F.inline(F.array(*map(build_segment, range(n_segments))))
    )


def _buckets(segments: DataFrame, width: int) -> DataFrame:
    """Assign a ``bucket`` and its ``size`` to each shared value and each pair of values that differ by one bit."""
    counts = materialize(
        segments.groupBy("scope", "value").agg(F.count("*").alias("size"))
    )
    wildcards = F.array(
        *(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(width))
    )
    variants = counts.withColumn("wildcard", F.explode(wildcards))
    variants = variants.withColumn(
        "variant", F.col("value").bitwiseOR(F.col("wildcard"))
    )
    is_set = F.col("value") == F.col("variant")
    with_bit_set = variants.where(is_set).select(
        "scope", "variant", "wildcard", F.col("size").alias("more")
    )
    neighbours = variants.where(~is_set).join(
        with_bit_set.hint("merge"), ["variant", "wildcard", "scope"]
    )
    pair_buckets = neighbours.select(
        "scope",
        F.explode(F.array("value", "variant")),
        F.col("size") + F.col("more"),
        F.xxhash64("scope", "value", "wildcard"),
    )
    return (
        counts.where(F.col("size") > 1)
        .withColumn("bucket", F.xxhash64("scope", "value"))
        .union(pair_buckets)
    )


def _link_bucket_fingerprints(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges that connect the fingerprints in each bucket that are within Hamming distance ``max_distance``."""
    for batch in batches:
        members, offsets = ragged.from_arrow(batch["members"])
        members = members.to_numpy()
        ends = np.repeat(offsets[1:], np.diff(offsets))
        nodes, node_indices = np.unique(members, return_inverse=True)
        union_find = UnionFind(len(nodes))
        left = np.arange(len(members))
        for step in range(1, np.diff(offsets).max(initial=0)):
            left = left[left + step < ends[left]]
            matched = left[
                np.bitwise_count((members[left] ^ members[left + step]).view(np.uint64))
                <= max_distance
            ]
            union_find.link(node_indices[matched], node_indices[matched + step])
        roots = nodes[union_find.roots()]
        yield pa.record_batch(
            {"source": nodes[nodes != roots], "target": roots[nodes != roots]}
        )


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int = 3, bucket_size: int = 1024
) -> DataFrame:
    """Return (``source``, ``target``) edges that connect all distinct ``node`` values within ``max_distance`` bits.

    ``bucket_size`` limits the work per task and does not affect the connected components.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    n_segments, n_bits = max_distance // 2 + 1, 64
    entries = fingerprints.select(
        "node", F.col("node").alias("bits"), F.lit(0).alias("bucket")
    )
    edges = []
    while True:
        width = n_bits // n_segments
        n_bits -= width
        segments = _explode_segments(entries, n_segments, width)
        members = materialize(
            lookup(
                segments, _buckets(segments, width).hint("merge"), ["scope", "value"]
            )
        )
        # Once fewer bits remain than segments, the remaining bits and the wildcards bound the bucket size.
        is_oversized = (F.col("size") > bucket_size) & F.lit(n_bits >= n_segments)
        buckets = (
            members.where(~is_oversized)
            .groupBy("bucket")
            .agg(F.collect_list("node").alias("members"))
        )
        edges.append(
            buckets.mapInArrow(
                partial(_link_bucket_fingerprints, max_distance),
                "source long, target long",
            )
        )
        entries = members.where(is_oversized)
        if entries.isEmpty():
            return materialize(reduce(DataFrame.union, edges))


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and the row key for each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest id in the connected component, and is null only if all its ids are null. ``kept`` flags that row and
    its exact duplicates; a hash breaks ties between different texts with the same id. Texts with no words form
    one component. Empty input gives empty output, and other columns are not read.
    """
    node_col = fingerprint("text", shingle_words).alias("node")
    rows = materialize(
        select_id_and_text(docs, id_col, text_col).select(
            "doc_id", node_col, *row_key()
        )
    )
    sort_key = F.struct(*ROW_KEY, "doc_id")
    nodes = materialize(rows.groupBy("node").agg(F.min(sort_key).alias("own_first")))
    components = with_component_min(
        nodes, build_similarity_edges(nodes, max_distance), "own_first", "first"
    )
    return lookup(rows, components.hint("merge"), ["node"]).select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("kept"),
        *ROW_KEY,
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, preserving all columns regardless of name."""
    decisions = find_near_duplicates(
        docs, id_col, text_col, shingle_words, max_distance
    )
    return select_rows_by_keys(
        docs, decisions.where("kept").select(ROW_KEY).distinct(), id_col, text_col
    )
