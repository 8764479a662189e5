"""Partition sizing tests for multi-date plans, where rows fan out after the shuffle."""

from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    hour,
    input_file_name,
    spark_partition_id,
    timestamp_seconds,
)

from tests.support import (
    Crash,
    assert_same_rows,
    create_df,
    rows_of,
    settings,
    write_extracts,
)
from tests.worked_example import AS_OF, TABLES, make_order
from tierwise import Extracts, ScoringPlan
from tierwise.analytics import history
from tierwise.models.forecasts import ForecastModel
from tierwise.models.markov import with_step_revenue
from tierwise.operators import dated, metrics
from tierwise.queries import models
from tierwise.queries.catalogue import QUERIES
from tierwise.queries.common import DEFAULT_CONFIG
from tierwise.sources.scratch import materialize
from tierwise.sources.tables import Table

ROWS_PER_TASK = 600


def patch_rows_per_task(num_rows: int = ROWS_PER_TASK):
    return patch.object(dated, "DATED_ROWS_PER_TASK", num_rows)


def max_partition_rows(df: DataFrame) -> int:
    return max(size for _, size in rows_of(df.groupBy(spark_partition_id()).count()))


def max_file_rows(df: DataFrame) -> int:
    files = df.select(input_file_name().alias("file"))
    return max(size for _, size in rows_of(files.groupBy("file").count()))


@pytest.fixture(scope="module")
def buyers_dir(tmp_path_factory) -> str:
    buyer_ids = range(1, 601)
    listed_on = AS_OF.replace(year=2022)
    tables = TABLES | {
        "sales_orders": [make_order(n, "2023-01-01", n, 10) for n in buyer_ids],
        "customer_segments": [(n, n, f"buyer {n}", "A", listed_on) for n in buyer_ids],
    }
    return write_extracts(tmp_path_factory.mktemp("buyers"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        "threshold_history",
        "tier_lifetime_value",
        "tier_mix_forecast",
        "tier_spells",
        "tier_transitions",
        "repurchase_model",
        "spend_forecast",
    ],
)
def test_order_aggregation_partition_size_is_bounded(spark, buyers_dir, name):
    with (
        patch_rows_per_task(),
        patch.object(metrics, "look_back", side_effect=Crash) as mock_look_back,
        pytest.raises(Crash),
    ):
        QUERIES[name](spark, buyers_dir)
    orders, dates, *_ = mock_look_back.call_args.args
    assert max_partition_rows(orders) * len(dates) <= 2 * ROWS_PER_TASK


def test_roster_partition_size_is_bounded(spark, buyers_dir):
    with patch_rows_per_task():
        roster = ScoringPlan(
            Extracts(spark, buyers_dir), DEFAULT_CONFIG.half_year
        ).roster
    assert max_partition_rows(roster) <= 2 * ROWS_PER_TASK


def test_results_are_independent_of_task_count(spark, awkward_dir, large_scale):
    default_plan, partitioned_plan = [
        ScoringPlan(Extracts(spark, awkward_dir), DEFAULT_CONFIG.half_year)
        for _ in "ab"
    ]
    with patch_rows_per_task(default_plan.qualifying().count() * 3):
        assert partitioned_plan.dated_tasks > 1
    assert default_plan.dated_tasks is None
    assert_same_rows(
        partitioned_plan.stored_listing, rows_of(default_plan.stored_listing)
    )


def test_listing_join_partition_size_is_bounded(spark, buyers_dir, large_scale):
    with patch_rows_per_task():
        listing = ScoringPlan(
            Extracts(spark, buyers_dir), DEFAULT_CONFIG.half_year
        ).stored_listing
    assert max_file_rows(listing) <= 2 * ROWS_PER_TASK


def test_materialize_with_task_count_inherits_and_preserves_session_conf(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        conf_before = spark.conf.getAll
        seconds = spark.range(200).selectExpr("id % 100 as id")
        hours = seconds.groupBy("id").agg(F.max(hour(timestamp_seconds("id"))))
        materialized_df = materialize(hours, tasks=5)
        assert spark.conf.getAll == conf_before
    assert len(materialized_df.inputFiles()) == 5
    assert_same_rows(materialized_df, [(n, 9) for n in range(100)])
    assert spark.sql("SHOW VIEWS IN global_temp LIKE 'tierwise*'").isEmpty()


@pytest.mark.parametrize(
    "name", ["tier_lifetime_value", "tier_mix_forecast", "tier_transitions"]
)
def test_tier_transition_partition_size_is_bounded(
    spark, buyers_dir, large_scale, name
):
    with (
        patch_rows_per_task(),
        patch.object(
            history, "transition_matrix", side_effect=Crash
        ) as mock_transition_matrix,
        patch.object(models, "transition_matrix", mock_transition_matrix),
        pytest.raises(Crash),
    ):
        QUERIES[name](spark, buyers_dir)
    transitions, *_ = mock_transition_matrix.call_args.args
    assert max_partition_rows(transitions) <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize("tasks", [None, 5])
def test_step_revenue_includes_only_orders_in_its_period(spark, tasks):
    dates = DEFAULT_CONFIG.half_year[:3]
    snapshot_rows = [(day, customer, "A", "R") for day in dates for customer in (1, 2)]
    snapshots = create_df(
        spark,
        "snapshot_date date, customer_id bigint, segment string, tier string",
        snapshot_rows,
    )
    orders = [
        (1, 1, 15, 1.0),
        (1, 1, 31, 2.5),
        (1, 1, 31, 2.5),
        (1, 2, 1, 7.0),
        (2, 2, 15, 0.0),
    ]
    facts = create_df(
        spark,
        "customer_id bigint, ordered_at timestamp_ntz, amount double",
        [
            (customer, datetime(2024, month, day), amount)
            for customer, month, day, amount in orders
        ],
    )
    transitions = with_step_revenue(
        history.compute_tier_transitions(snapshots, dates, tasks), facts, dates, tasks
    )
    expected = [
        (1, dates[0], 5.0),
        (1, dates[1], 7.0),
        (2, dates[0], None),
        (2, dates[1], 0.0),
    ]
    assert_same_rows(
        transitions.select("customer_id", "snapshot_date", "earned"), expected
    )


def test_tier_spell_write_partition_size_is_bounded(spark, buyers_dir):
    original_conform = Table.conform
    partition_sizes = []

    def conform_spy(table: Table, df: DataFrame) -> DataFrame:
        partition_sizes.append(max_partition_rows(df))
        return original_conform(table, df)

    with (
        patch.object(dated, "SORTED_ROWS_PER_TASK", 150),
        patch.object(Table, "conform", conform_spy),
    ):
        partitioned_df = QUERIES["tier_spells"](spark, buyers_dir)
    assert max(partition_sizes) <= 2 * 150
    assert_same_rows(partitioned_df, rows_of(QUERIES["tier_spells"](spark, buyers_dir)))


@pytest.mark.parametrize("name", ["repurchase_model", "spend_forecast"])
def test_training_data_partition_size_is_bounded(spark, buyers_dir, large_scale, name):
    with (
        patch_rows_per_task(100),
        patch.object(ForecastModel, "train", side_effect=Crash) as mock_train,
        pytest.raises(Crash),
    ):
        QUERIES[name](spark, buyers_dir)
    assert max_file_rows(*mock_train.call_args.args) <= 2 * 100
