"""Extract structured fields from a DataFrame of HTML pages.

Python only extracts the selected raw strings from each page, in one pass and without a shuffle. All further
parsing is done with column expressions.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from shelfmill.functions.text import strip
from shelfmill.operators.selectors import PageReader, Selector

Finder = Callable[[Selector], Column]
Rule = Callable[[Finder], Column]


def extract_fragments(
    pages: DataFrame,
    profile: Mapping[str, Selector],
    keep_cols: Sequence[str],
    html: str = "html",
) -> DataFrame:
    """Return ``keep_cols`` and one column of raw values per selector. Null HTML is treated as an empty page."""
    selectors = list(profile.values())
    is_list_by_name = {name: selector.gives_list for name, selector in profile.items()}
    fields = [pages.schema[name] for name in keep_cols] + [
        StructField(name, ArrayType(StringType()) if is_list else StringType())
        for name, is_list in is_list_by_name.items()
    ]

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = PageReader(selectors)
        for batch in batches:
            rows = [
                reader.read(raw_html.as_py().decode(errors="replace"))
                for raw_html in batch[html]
            ]
            fragments = {
                name: pa.array(
                    [row[i] for row in rows],
                    pa.list_(pa.string()) if is_list else pa.string(),
                )
                for i, (name, is_list) in enumerate(is_list_by_name.items())
            }
            yield pa.record_batch({name: batch[name] for name in keep_cols} | fragments)

    # Cast to binary so that a page with invalid UTF-8 cannot fail its task.
    binary_pages = pages.select(
        *keep_cols, F.coalesce(html, F.lit("")).cast("binary").alias(html)
    )
    return binary_pages.mapInArrow(extract_batches, StructType(fields))


def extract_fields(
    pages: DataFrame,
    rules: Mapping[str, Rule],
    keep_cols: Sequence[str],
    html: str = "html",
) -> DataFrame:
    """Return ``keep_cols`` and one column per rule.

    A rule builds its expression from ``find(selector)`` columns. Only the selectors that the given rules
    reference are evaluated, each once, because the optimizer cannot prune columns inside a Python stage.
    """
    fragment_cols: dict[Selector, str] = {}

    def find(selector: Selector) -> Column:
        return F.col(
            fragment_cols.setdefault(selector, f"_fragment_{len(fragment_cols)}")
        )

    columns = [rule(find).alias(name) for name, rule in rules.items()]
    profile = {name: selector for selector, name in fragment_cols.items()}
    return extract_fragments(pages, profile, keep_cols, html).select(
        *keep_cols, *columns
    )


def stripped_rule(selector: Selector) -> Rule:
    """Build a rule that returns a selector's value, stripping whitespace from text values."""

    def rule(find: Finder) -> Column:
        value = find(selector)
        if selector.take != "text":
            return value
        return F.transform(value, strip) if selector.gives_list else strip(value)

    return rule


def apply_profile(
    pages: DataFrame,
    profile: Mapping[str, Selector],
    keep_cols: Sequence[str],
    html: str = "html",
) -> DataFrame:
    """Apply user-supplied selectors to any corpus of pages, stripping whitespace from text values."""
    return extract_fields(
        pages,
        {name: stripped_rule(selector) for name, selector in profile.items()},
        keep_cols,
        html,
    )
