"""Backfill a stream from recorded tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill import storage
from shelfmill.session import task_count
from shelfmill.sources.tables import read_table
from shelfmill.streaming.base import Stream


def replay(stream: Stream, data_dir: str, waves: int = 3) -> DataFrame:
    """Replay the stream's input tables, unchanged, through the landing zone and return the stream's result.

    Rows are split round-robin into ``waves`` groups, and the stream resumes from its checkpoint after each.
    Versions, attempts and pages of one entity therefore arrive separately and out of order, as in a live crawl.
    """
    spark, landing = stream.lake.spark, stream.landing
    staging_dir = f"{landing.folder}/waiting"
    n_splits = 0
    for table in stream.tables:
        df = read_table(spark, data_dir, table)
        n_splits += df.rdd.getNumPartitions()
        with_wave = df.withColumn("wave", F.monotonically_increasing_id() % waves)
        with_wave.write.partitionBy("wave").parquet(f"{staging_dir}/{table}")
    n_partitions = max(n_splits, spark.sparkContext.defaultParallelism)
    for wave in range(waves):
        for table in stream.tables:
            if storage.exists(spark, wave_dir := f"{staging_dir}/{table}/wave={wave}"):
                storage.move(spark, wave_dir, f"{landing.path(table)}/wave-{wave}")
        stream.catch_up(
            partitions=n_partitions if n_partitions < task_count(spark) else None
        )
    return stream.result()
