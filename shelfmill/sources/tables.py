"""Reader for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.operators.frames import repartition_if_small
from shelfmill.schemas import INPUT_TABLES


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema. Set ``spread`` to repartition before costly per-row work."""
    df = spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
    return repartition_if_small(df) if spread else df
