from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.support import (
    assert_same_rows,
    create_df,
    get_query_plan,
    rows_of,
    settings,
    fetch_sql_rows,
    create_materialized_df,
)
from tierwise.operators import joins
from tierwise.operators.joins import (
    HotKeys,
    SummaryTable,
    broadcast_if_small,
    join_dimension,
)
from tierwise.queries.catalogue import QUERIES

SKEWED_ROWS = [
    (key, n)
    for n, key in enumerate([1] * 40 + [None] * 20 + [99] * 15 + list(range(30)))
]
DIMENSION_ROWS = [(key, f"name {key}") for key in range(1, 20)]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("max_hot_keys", [1, 100])
@pytest.mark.parametrize("identity", [None, "n"])
def test_join_dimension_matches_plain_join(
    spark, large_scale, how, max_hot_keys, identity
):
    df = create_df(spark, "key bigint, n bigint", SKEWED_ROWS)
    dimension = create_df(spark, "key int, name string", DIMENSION_ROWS)
    single_partition = settings(spark, {"spark.sql.shuffle.partitions": "1"})
    with single_partition, patch.object(joins, "MAX_HOT_KEYS", max_hot_keys):
        joined = join_dimension(df, dimension, ["key"], how, identity)
    assert_same_rows(joined, rows_of(df.join(dimension, "key", how)))


def test_join_distinct_deduplicates_hot_and_regular_keys(spark, large_scale):
    df = create_df(
        spark, "key bigint, n bigint", SKEWED_ROWS + SKEWED_ROWS[::7] + [(2, 500)] * 50
    )
    dimension = create_df(spark, "key bigint, name string", DIMENSION_ROWS)
    joined = HotKeys(df, "key").join_distinct(df, "n", dimension, "left")
    expected = df.groupBy("key", "n").count().join(dimension, "key", "left")
    assert_same_rows(joined, rows_of(expected))


@pytest.mark.parametrize("flood", [0, 50])
def test_duplicates_are_restored_after_distinct_join(spark, large_scale, flood):
    input_rows = SKEWED_ROWS + SKEWED_ROWS[::7] + [(2, 500)] * flood
    df = create_df(spark, "key bigint, n bigint", input_rows)
    hot_keys = HotKeys(df, "key", identity="n")
    joined = hot_keys.join_distinct(
        df, "n", create_df(spark, "key bigint, name string", DIMENSION_ROWS), "left"
    )
    assert hot_keys.has_flood == bool(flood) and joined.count() == len(set(input_rows))
    assert_same_rows(hot_keys.restore_copies(joined).select("key", "n"), input_rows)


def test_hot_key_limit_scales_with_task_count(spark, large_scale):
    df = create_df(spark, "key bigint, n bigint", SKEWED_ROWS)
    with patch.object(joins, "MAX_HOT_KEYS", 1):
        assert (
            df.filter(HotKeys(df, "key").is_hot).select("key").distinct().count() == 3
        )


@pytest.mark.parametrize("identity", [None, "id"])
def test_hot_key_does_not_skew_partitions(spark, identity):
    key = when(col("id") % 3 == 0, 7).otherwise(col("id")).alias("key")
    df = spark.range(0, 300_000, numPartitions=12).select("id", key)
    dimension = spark.range(300_000).select(
        col("id").alias("key"), lit(1).alias("found")
    )
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, spark_conf):
        hot_keys = HotKeys(df, "key", identity=identity)
        for joined in (
            hot_keys.join(df, dimension, "left"),
            hot_keys.join_distinct(df, "id", dimension, "left"),
            SummaryTable.of(dimension).attach_to(df, ["key"]),
        ):
            partition_sizes = [
                n
                for _, n in joined.groupBy(spark_partition_id()).sum("found").collect()
            ]
            assert sum(partition_sizes) == 300_000
            assert max(partition_sizes) < 45_000


def test_only_small_files_are_broadcast(spark, large_scale, capsys):
    df = create_df(spark, "key bigint, n bigint", SKEWED_ROWS)
    dimension = create_materialized_df(spark, "key bigint, name string", DIMENSION_ROWS)
    assert "Broadcast" in get_query_plan(
        df.join(broadcast_if_small(dimension), "key"), capsys
    )
    with patch.object(joins, "MAX_BROADCAST_FILE_BYTES", 100):
        assert "Broadcast" not in get_query_plan(
            df.join(broadcast_if_small(dimension), "key"), capsys
        )


@pytest.mark.parametrize("limit", [2, 3])
def test_summary_is_broadcast_only_within_row_limit(spark, large_scale, capsys, limit):
    labels = create_df(
        spark, "key bigint, label string", [(1, "one"), (2, "two"), (None, "none")]
    )
    with patch.object(joins, "MAX_BROADCAST_ROWS", limit):
        summary = SummaryTable.of(labels)
    joined = summary.attach_to(
        create_df(spark, "key bigint", [(1,), (3,), (None,)]), ["key"], "left"
    )
    assert ("Broadcast" in get_query_plan(joined, capsys)) == (limit == 3)
    assert_same_rows(joined, [(1, "one"), (3, None), (None, "none")])


def test_large_summary_is_broadcastable_after_filtering(spark):
    summary_df = create_df(spark, "key bigint, name string", DIMENSION_ROWS)
    with patch.object(joins, "MAX_BROADCAST_BYTES", 100):
        summary = SummaryTable.of(summary_df)
        assert (
            not summary.is_small
            and summary.reshape(lambda df: df.filter("key = 1")).is_small
        )


@pytest.mark.parametrize(
    "name", ["rfm_snapshot", "order_date_conversion", "stream_order_facts"]
)
def test_results_match_sql_without_broadcast_joins(
    spark, awkward_dir, large_scale, name
):
    with patch.multiple(joins, MAX_BROADCAST_ROWS=0, MAX_BROADCAST_FILE_BYTES=0):
        result = QUERIES[name](spark, awkward_dir)
    assert_same_rows(result, fetch_sql_rows(awkward_dir, f"FROM ${name}"))
