"""Skew-resistant window operations over the ordered rows of each key.

A plain window sorts all rows of a key in a single task. Here each key's rows are split into blocks of bounded
size. Blocks are processed independently, and at most two rows per block are combined to propagate values across
block boundaries. Keys must not be null, and the ordering must be unique within a key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfmill.operators.frames import matching, anti_join
from shelfmill.scratch import materialize

BLOCK_ROWS = 16_384


def _with_block_id(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_block``, an id that is non-decreasing in ``order`` and splits each key into bounded blocks.

    A 32-bit counter, such as a page number, is bucketed by division. Any other sort key may be unevenly
    distributed, as with bursty timestamps, so the rows are sorted and bucketed by row id instead. That sort
    is only applied to keys with more than ``BLOCK_ROWS`` rows.
    """
    if rows.select(*order).dtypes == [(order[0], "int")]:
        return rows.withColumn("_block", F.floor(F.col(order[0]) / BLOCK_ROWS))
    single_block_df = rows.withColumn("_block", F.lit(0).cast("long"))
    skewed_keys = rows.groupBy(*keys).count().where(F.col("count") > BLOCK_ROWS)
    if not skewed_keys.count():
        return single_block_df
    sorted_df = matching(rows, skewed_keys, keys).orderBy(*keys, *order)
    blocked_df = materialize(
        sorted_df.withColumn(
            "_block", F.floor(F.monotonically_increasing_id() / BLOCK_ROWS)
        )
    )
    return (
        anti_join(single_block_df, skewed_keys, keys)
        .unionByName(blocked_df)
        .select(single_block_df.columns)
    )


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def with_running_sums(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Column
) -> DataFrame:
    """Add a running sum per key for each named measure, including the current row.

    ``rows`` may be evaluated twice; materialize it first if it is expensive to compute.
    """
    blocked_df = _with_block_id(rows, keys, order)
    block_keys = [*keys, "_block"]
    preceding_blocks = _cumulative_window(
        Window.partitionBy(*keys).orderBy("_block"), -1
    )
    prefix_sums = F.struct(
        *(
            F.zeroifnull(F.sum(name).over(preceding_blocks)).alias(name)
            for name in measures
        )
    )
    block_offsets_df = (
        blocked_df.groupBy(*block_keys)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(*block_keys, prefix_sums.alias("_carried"))
    )
    block_window = _cumulative_window(
        Window.partitionBy(*block_keys).orderBy(*order), 0
    )
    running_sums = {
        name: F.col("_carried")[name] + F.zeroifnull(F.sum(measure).over(block_window))
        for name, measure in measures.items()
    }
    return (
        blocked_df.join(block_offsets_df, block_keys)
        .withColumns(running_sums)
        .drop("_block", "_carried")
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` lagged by one row per key; null for each key's first row."""
    values = F.struct(*columns)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    lagged_df = _with_block_id(rows, keys, order).withColumns(
        {
            "previous": F.lag(values).over(block_window),
            "_next": F.lead(F.lit(True)).over(block_window),
        }
    )
    is_block_start = F.col("previous").isNull()
    block_starts_df = (
        lagged_df.where(is_block_start | F.col("_next").isNull())
        .withColumn(
            "_across", F.lag(values).over(Window.partitionBy(*keys).orderBy(*order))
        )
        .where(is_block_start)
        .select(*rows.columns, F.col("_across").alias("previous"))
    )
    return (
        lagged_df.where(~is_block_start)
        .select(*rows.columns, "previous")
        .unionByName(block_starts_df)
    )


def _merge_periods(
    periods_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Close each open period at the start of the next, and merge the two if their values are equal."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    follows_open_period = F.lag(F.col("valid_to").isNull(), default=False).over(window)
    is_continuation = follows_open_period & F.lag(value_col).over(window).eqNullSafe(
        F.col(value_col)
    )
    return (
        periods_df.withColumns(
            {
                "_starts": ~is_continuation,
                "_end": F.coalesce("valid_to", F.lead("valid_from").over(window)),
            }
        )
        .withColumn(
            "_period", F.count_if("_starts").over(_cumulative_window(window, 0))
        )
        .groupBy(*keys, "_period", value_col)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("_end", "valid_from").alias("valid_to"),
            F.sum("n_rows").alias("n_rows"),
        )
    )


def build_validity_periods(
    rows: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with equal values (null-safe) into SCD Type 2 periods.

    Each period has ``valid_from``, ``valid_to`` (the next period's start, null for the last) and ``n_rows``.
    """
    observations_df = _with_block_id(
        rows.select(key, time_col, value_col), [key], [time_col]
    ).select(
        key,
        value_col,
        "_block",
        F.col(time_col).alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(1).alias("n_rows"),
    )
    block_periods_df = _merge_periods(observations_df, [key, "_block"], value_col)
    is_boundary = (F.col("_period") == 1) | F.col("valid_to").isNull()
    columns = [key, "valid_from", "valid_to", value_col, "n_rows"]
    boundary_periods_df = _merge_periods(
        block_periods_df.where(is_boundary).select(columns), [key], value_col
    )
    return (
        block_periods_df.where(~is_boundary)
        .select(columns)
        .unionByName(boundary_periods_df.select(columns))
    )


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    key: str,
    row_time_col: str,
    history_time_col: str,
    forward: bool = False,
) -> DataFrame:
    """Join each row to the latest ``history`` entry for its key at or before the row's timestamp.

    With ``forward``, use the earliest entry at or after that timestamp. Unmatched rows get null columns.
    Both sides are unioned into one timeline, so the cost scales with the sum of their sizes, not the product.
    """
    entry = F.struct(*(name for name in history.columns if name != key))
    entries_df = history.select(
        key, F.col(history_time_col).alias("_time"), entry.alias("_entry")
    )
    probe_df = rows.select(
        key, F.col(row_time_col).alias("_time"), F.struct(*rows.columns).alias("_row")
    )
    # On equal timestamps, history entries are scanned first, and probe rows are spread across blocks by hash.
    is_probe = F.col("_entry").isNull()
    tiebreakers = {
        "_side": ~is_probe if forward else is_probe,
        "_hash": F.xxhash64("_row"),
    }
    unioned_df = entries_df.unionByName(probe_df, allowMissingColumns=True).withColumns(
        tiebreakers
    )
    timeline_df = _with_block_id(unioned_df, [key], ["_time", *tiebreakers])

    scan_order, nearest_by = (F.desc, F.min_by) if forward else (F.asc, F.max_by)
    last_entry = F.last("_entry", ignorenulls=True)
    preceding_blocks = _cumulative_window(
        Window.partitionBy(key).orderBy(scan_order("_block")), -1
    )
    carryover_df = (
        timeline_df.groupBy(key, "_block")
        .agg(nearest_by("_entry", F.when(~is_probe, F.col("_time"))).alias("_entry"))
        .select(key, "_block", last_entry.over(preceding_blocks).alias("_carried"))
    )
    block_window = Window.partitionBy(key, "_block").orderBy(
        scan_order("_time"), scan_order("_side")
    )
    return (
        timeline_df.join(carryover_df, [key, "_block"])
        .withColumn(
            "_match",
            F.coalesce(
                last_entry.over(_cumulative_window(block_window, 0)), "_carried"
            ),
        )
        .where(is_probe)
        .select("_row.*", "_match.*")
    )
