"""Small DataFrame helpers that control the query plan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmill.session import task_count


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows to be empty."""
    fields = StructType.fromDDL(schema)
    return (
        spark.range(1)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in fields))
        .limit(0)
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave at least half of the cores idle.

    Use this before expensive per-row work. Larger scans are returned without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if cores / 2 < n_partitions <= cores:
        # Files are split by bytes but read by row groups, so some partitions may be empty.
        n_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df.repartition(cores) if n_partitions <= cores / 2 else df


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is computed only once per row.

    After a plain ``withColumn``, the optimizer inlines the expression into every filter on it, so a response
    body would be parsed again for each one. A single-row generator acts as an optimization barrier.
    """
    computed = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(computed)))


def total(rows: DataFrame, aggregate: Column | None = None) -> Column:
    """Return a global aggregate, by default the row count, as a scalar subquery."""
    return rows.agg(F.count("*") if aggregate is None else aggregate).scalar()


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, with a lookup table that has few rows per key.

    Adaptive query execution broadcasts the table if it is small at runtime, and otherwise splits skewed
    partitions. However, it only splits a join that has its own shuffles, and a join shares them with an
    adjacent aggregate or window on the same key. Adding the key's hash to the join key forces separate ones.
    """
    for key, dtype in set(rows.dtypes) - set(table.dtypes):
        if key in on:
            # Equal values only have equal hashes if their types match.
            table = table.withColumn(key, F.col(key).try_cast(dtype))
    key_hash = F.hash(*on).alias("_route")
    return (
        rows.select("*", key_hash)
        .join(table.select("*", key_hash), [*on, "_route"], how)
        .drop("_route")
    )


def matching(rows: DataFrame, others: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``others`` (a semi join). Keys may be skewed on either side."""
    return lookup(rows, others.select(*on).distinct(), on, "left_semi")


def anti_join(rows: DataFrame, others: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``others``. Keys may be skewed on either side."""
    return lookup(rows, others.select(*on).distinct(), on, "left_anti")


def replicate_rows(
    rows: DataFrame, count: Column, index_col: str, chunk: int = 4096
) -> DataFrame:
    """Repeat each row ``count`` times with a zero-based ``index_col``. Large counts are split across tasks."""
    offsets = F.explode(F.sequence(F.lit(0), count - 1, F.lit(chunk)))
    chunks = (
        rows.where(count > 0)
        .withColumn(index_col, offsets)
        .repartition(task_count(rows.sparkSession))
    )
    return chunks.withColumn(
        index_col,
        F.explode(F.sequence(index_col, F.least(F.col(index_col) + chunk, count) - 1)),
    )
