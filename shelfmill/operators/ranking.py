"""Top-k per group and global row numbering.

Spark plans a filter on ``row_number`` as a window group limit before and after the shuffle. Each input task
emits at most ``k`` rows per group, so no task receives all rows of a skewed group.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmill.scratch import materialize


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based row number in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(F.col("place") <= k)


def top_distinct_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` distinct rows of each group. Only exact duplicates may tie in ``order``."""
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_rank", rank).where(F.col("_rank") <= k).drop("_rank").distinct()
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order, 1).drop("place")


def latest_per_key(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return the latest record for each key."""
    return first_per_group(df, [key], F.desc(time_col))


def with_position(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add ``position``, a 0-based global row index in the given order, without a single-partition sort."""
    id_columns = {
        "_range": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order).withColumns(id_columns))
    partition_stats = (
        sorted_df.groupBy("_range")
        .agg(F.min("_id"), F.count("*"))
        .toArrow()
        .sort_by("_range")
    )
    partition_ids, first_ids, row_counts = (
        column.to_numpy() for column in partition_stats.columns
    )
    offsets = pa.table(
        {
            "_range": partition_ids,
            "_shift": row_counts.cumsum() - row_counts - first_ids,
        }
    )
    # Safe to broadcast: the offsets have one row per partition, regardless of table size.
    joined_df = sorted_df.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), "_range"
    )
    return joined_df.select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias("position")
    )
