"""A small test corpus covering edge cases. All of its text is synthetic."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use for output or intermediate results.
CLASHING_COLUMNS = "score ids n_tokens cleaned row row_id row_hash node digest kept place starts shard label _route".split()

_ASCII_LOWER_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(seed, n_words):
    """Generate synthetic text with a heavily skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = "the an ing ré tion ou sch ña er to".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 4])))
        for _ in range(n_words)
    )


def words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWER_TABLE) if lower else text or "",
    )


SHARED_PASSAGE = generate_text("shared", 60)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "One"),
    (5, "one  TWO"),
    (6, "one\x0btwo"),
    (7, "É é\xa0İ\x1c漢字 🎮\x00 it's <|endoftext|>  \n\n"),
    (8, generate_text(8, 400)),
    (8, generate_text(8, 400)),
    (8, generate_text("same id", 40) + " " + SHARED_PASSAGE),
    (9, generate_text(8, 400).replace(" ", "\n ", 5)),
    (10, generate_text(8, 400) + " more"),
    (
        11,
        f"  {generate_text(11, 30)}\n{SHARED_PASSAGE}\n{generate_text(12, 30)} {SHARED_PASSAGE}\n",
    ),
    (12, "again " * 40),
    (13, "and " + "again " * 20 + "end"),
    (14, generate_text(14, 30_000)),
    (15, "ab" * 3000),
    (None, SHARED_PASSAGE),
    (None, generate_text("no id", 20)),
    (-(2**62), "negative id"),
    (2**62, "negative  id"),
]


def documents(spark, rows):
    """Build a two-partition DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    docs_df = make_df(spark, rows, "doc_id long, text string").repartition(2)
    return docs_df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def as_multiset(rows):
    """Convert a list of rows or a DataFrame to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows if isinstance(rows, list) else rows.collect()))


def extra_columns_preserved(rows, *replaced_columns):
    return all(
        row[name] == "extra"
        for row in rows
        for name in CLASHING_COLUMNS
        if name not in replaced_columns
    )


def min_non_null_id(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def find_components(items, is_linked):
    """Return each item's connected component as a set of indices, with edges defined by ``is_linked``."""
    components = [{index} for index in range(len(items))]
    for i in range(len(items)):
        for j in range(i):
            if components[i] is not components[j] and is_linked(items[i], items[j]):
                merged = components[i] | components[j]
                for index in merged:
                    components[index] = merged
    return components
