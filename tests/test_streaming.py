"""Tests for streaming jobs, including recovery from mid-batch crashes."""

import random
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.support import (
    Crash,
    create_arrow_table,
    assert_same_rows,
    create_df,
    get_query_plan,
    rows_of,
    settings,
    fetch_sql_rows,
    create_materialized_df,
    write_extracts,
)
from tests.worked_example import AS_OF, PREVIOUS_AS_OF, make_order
from tierwise import Extracts, ScoringPlan, Warehouse
from tierwise.cli import STREAMS
from tierwise.sources.schemas import EXTRACT_SCHEMAS
from tierwise.sources.tables import PartitionedTable
from tierwise.streaming import job as jobs
from tierwise.streaming.feed import FeedUpsertStream
from tierwise.streaming.replay import replay_extract
from tierwise.streaming.rollover import DayRolloverStream

STREAM_QUERY_NAMES = {
    "order-facts": "stream_order_facts",
    "customer-metrics": "stream_customer_metrics",
    "tiers": "stream_tier_refresh",
    "daily-volume": "stream_daily_volume",
    "lapse-alerts": "stream_lapse_alerts",
    "feed-orders": "stream_feed_upsert",
    "amended-metrics": "stream_amended_metrics",
    "rolling-scores": "stream_day_rollover",
}


@pytest.mark.parametrize("kind", STREAMS)
def test_batches_are_applied_exactly_once_despite_crashes(
    spark, awkward_dir, warehouse, tmp_path, kind
):
    def create_job():
        return STREAMS[kind](
            ScoringPlan(Extracts(spark, awkward_dir), AS_OF), warehouse
        )

    def run(job):
        job.start(job.read_source(str(input_dir))).awaitTermination()
        return job.read()

    def run_and_crash_after(job, target, method_name):
        original_method = getattr(target, method_name)

        def crash(*args):
            original_method(*args)
            raise Crash

        with (
            patch.object(target, method_name, crash),
            pytest.raises(StreamingQueryException, match="Crash"),
        ):
            run(job)

    def write_batch(name, rows):
        pq.write_table(
            create_arrow_table(EXTRACT_SCHEMAS[job.source], rows),
            input_dir / f"{name}.parquet",
        )

    def compute_expected_rows(rows):
        extracts_dir = write_extracts(
            tmp_path / f"first {len(rows)}", **tables | {job.source: rows}
        )
        return fetch_sql_rows(extracts_dir, f"FROM ${STREAM_QUERY_NAMES[kind]}")

    input_dir = tmp_path / "arrivals"
    tables = awkward.generate_tables(seed=1)
    job = create_job()
    input_dir.mkdir()
    rows = random.Random(kind).sample(tables[job.source], len(tables[job.source]))
    midpoint = len(rows) // 2

    write_batch("first", rows[:midpoint])
    assert_same_rows(run(job), compute_expected_rows(rows[:midpoint]))

    write_batch("second", rows[midpoint:])
    run_and_crash_after(job, PartitionedTable, "replace_partitions")
    run_and_crash_after(job, job, "update")
    assert_same_rows(run(create_job()), compute_expected_rows(rows))


def test_rejected_messages_are_quarantined_once(spark, awkward_dir):
    warehouse = Warehouse.temporary(spark)
    job = FeedUpsertStream(warehouse)
    original_conf = spark.conf.getAll
    replay_extract(job, Extracts(spark, awkward_dir))
    assert spark.conf.getAll == original_conf
    assert_same_rows(
        job.quarantine.read(), fetch_sql_rows(awkward_dir, "FROM $order_feed_rejects")
    )
    assert len(list(Path(job.quarantine.path).rglob("*.parquet"))) == 1
    state_df = spark.read.format("statestore").load(
        warehouse.path(f"checkpoints/{job.name}")
    )
    assert state_df.schema["key"].dataType.names == ["new_id"]
    assert "string" not in state_df.schema.simpleString()


def test_job_rejects_restart_with_different_as_of_date(example, warehouse):
    STREAMS["customer-metrics"](ScoringPlan(example, AS_OF), warehouse)
    with pytest.raises(ValueError, match="holds totals for 2024-06-30"):
        STREAMS["customer-metrics"](ScoringPlan(example, PREVIOUS_AS_OF), warehouse)


def test_orders_after_fixed_as_of_date_are_logged(example, warehouse, caplog):
    replay_extract(
        STREAMS["order-facts"](ScoringPlan(example, AS_OF), warehouse),
        example,
        deliveries=1,
    )
    assert (
        "leaves out 1 orders of batch 0 that are dated after 2024-06-30" in caplog.text
    )


def test_as_of_date_advances_with_recorded_timestamps(example, warehouse, tmp_path):
    def process_batch(name: str, recorded_at: str, *orders) -> dict:
        rows = [(*row[:-1], datetime.fromisoformat(recorded_at)) for row in orders]
        pq.write_table(
            create_arrow_table(EXTRACT_SCHEMAS["sales_orders"], rows),
            input_dir / f"{name}.parquet",
        )
        job.start(job.read_source(str(input_dir))).awaitTermination()
        active_df = job.read().filter("frequency > 0")
        return {
            row[0]: row[1:]
            for row in rows_of(active_df["customer_id", "recency_days", "monetary"])
        }

    job = DayRolloverStream(example, warehouse)
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    expiring_order = make_order(1, "2024-01-02", 1, 10)
    future_order = make_order(2, "2024-07-01", 2, 20)
    assert process_batch(
        "first", "2024-06-30 23:59:59", expiring_order, future_order
    ) == {1: (180, 10)}
    assert process_batch("late copies", "2024-06-01", expiring_order, future_order) == {
        1: (180, 20)
    }
    draft_order = make_order(3, "2024-06-01", 3, 5, state="draft")
    assert process_batch("next day", "2024-07-01", draft_order) == {2: (0, 40)}
    assert_same_rows(
        job.progress.read(), [(0, AS_OF, 1), (1, AS_OF, 1), (2, date(2024, 7, 1), 0)]
    )


def test_small_batch_joins_contact_lookup_without_shuffle(
    spark, data_dir, warehouse, capsys
):
    plan = ScoringPlan(Extracts(spark, data_dir / "sf0.1"), AS_OF)
    batch_df = create_materialized_df(
        spark, EXTRACT_SCHEMAS["sales_orders"], [make_order(1, "2024-06-01", 1, 10)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        attributed_df = jobs.Lookups(plan, warehouse.path("lookups")).credit(batch_df)
        query_plan = get_query_plan(attributed_df, capsys)
    assert "hashpartitioning" not in query_plan and "contacts.parquet" not in query_plan
    assert "LessThanOrEqual(contact_id,1)" in query_plan and attributed_df.count() == 1


@pytest.mark.parametrize("copies, shuffles", [(2, 2), (50, 3)])
def test_batch_rows_are_shuffled_once_unless_heavily_duplicated(
    spark, large_scale, capsys, copies, shuffles
):
    rows = [(1, "a", None)] * copies + [
        (1, "b", None),
        (2, None, None),
        (None, "c", None),
    ]
    batch_df = create_materialized_df(
        spark, "id bigint, note string, new_id bigint", [*rows, (None, None, 1)]
    )
    with patch.object(jobs, "materialize", lambda df: df):
        actual_df = jobs.arrivals(batch_df, "id")
    assert (
        get_query_plan(actual_df, capsys).count("hashpartitioning") == shuffles
    )  # Includes one for the new IDs.
    assert_same_rows(
        actual_df,
        [
            (1, "a", copies, True),
            (1, "b", 1, True),
            (2, None, 1, False),
            (None, "c", 1, False),
        ],
    )


def test_batch_log_appends_without_shuffle(spark, warehouse, capsys):
    log = jobs.BatchLog(spark, warehouse.path("log"), "n bigint")
    with patch.object(
        log, "replace_partitions", wraps=log.replace_partitions
    ) as replace_partitions_spy:
        log.append(spark.range(10, numPartitions=5).toDF("n"), 0)
    assert "Exchange" not in get_query_plan(
        replace_partitions_spy.call_args.args[0], capsys
    )
    assert (
        len(list(Path(log.path).rglob("*.parquet"))) == 1 and log.read().count() == 10
    )


def test_batch_log_starts_new_partition_only_when_latest_is_full(spark, warehouse):
    log = jobs.BatchLog(spark, warehouse.path("log"), "n bigint")
    for batch_id, partition_bytes in [
        (0, 1),
        (1, 1 << 20),
        (1, 1),
        (2, 1),
        (3, 1 << 20),
    ]:
        with patch.object(jobs, "LOG_PART_BYTES", partition_bytes):
            log.append(create_df(spark, "n bigint", [(batch_id,)]), batch_id)
    assert_same_rows(spark.read.parquet(log.path), [(0, 0), (1, 0), (2, 1), (3, 1)])
