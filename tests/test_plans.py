"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F

from shelfmill.operators.frames import lookup, matching, repartition_if_small
from shelfmill.plans import crawl, pages, reviews
from shelfmill.session import overriding
from shelfmill.sinks.keyed_table import KeyedTable
from tests.support import executed_plan

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.mark.parametrize("join", [lookup, matching])
def test_skew_join_optimization_applies_between_aggregations_on_join_key(spark, join):
    key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(40_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )
    with overriding(spark, LARGE_TABLE_CONF):
        joined_df = join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert "skew=true" in executed_plan(
            joined_df.groupBy("key").agg(F.max("value"))
        )


def test_large_scans_are_not_repartitioned(spark):
    df = spark.range(100, numPartitions=50)
    assert repartition_if_small(df) is df


def test_top_n_limits_are_applied_before_shuffle(spark, datasets):
    plan = executed_plan(reviews.most_helpful_reviews(spark, datasets["tiny"]))
    assert set(re.findall(r"row_number\(\), (\d), Partial", plan)) == {"1", "3"}


def test_reports_prune_unused_columns(spark, datasets):
    plan = executed_plan(reviews.review_bomb_days(spark, datasets["tiny"]))
    scanned_columns = re.findall(
        r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    )
    assert scanned_columns == [
        "review_id",
        "appid",
        "voted_up",
        "created_at",
        "fetched_at",
    ]


def test_text_is_scored_once_without_python_udfs(spark, datasets):
    plan = executed_plan(reviews.filter_english_reviews(spark, datasets["tiny"]))
    assert plan.count("regexp_extract_all") == 1 and "Python" not in plan


def test_html_is_scanned_once_for_requested_fields_only(spark, datasets):
    plan = executed_plan(pages.extract_html_sections(spark, datasets["tiny"]))
    assert (
        plan.count("MapInArrow") == 1
        and len(set(re.findall(r"_fragment_\d+", plan))) == 2
    )


def test_attempt_limit_is_pushed_down_to_scan(spark, datasets):
    plan = executed_plan(crawl.resolve_attempts(spark, datasets["tiny"]))
    assert "LessThanOrEqual(attempt,5)" in plan


def test_keyed_table_filters_keys_before_resolving_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id bigint")
    for _ in range(2):
        table.upsert(spark.range(100))
    plan = executed_plan(table.read(among=spark.range(3)))
    assert plan.rindex("WindowGroupLimit") < plan.index("LeftSemi")
