import random
from collections import Counter
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tests.support import (
    Crash,
    assert_same_rows,
    at_scale,
    create_df,
    get_query_plan,
    rows_of,
    settings,
    create_materialized_df,
)
from tierwise import Extracts
from tierwise.sources import schemas
from tierwise.sources.extracts import SchemaMismatchError
from tierwise.sources.folders import Folder
from tierwise.sources.keyed import MergeOnReadTable
from tierwise.sources.scratch import ScratchFolder, scratch_scope
from tierwise.sources.tables import DatedTable, PartitionedTable, Table

MAY, JUNE = date(2024, 5, 31), date(2024, 6, 30)
DATED_SCHEMA = "snapshot_date date, n bigint"
COUNTS_SCHEMA = "key bigint, n bigint"


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_extracts_round_trip_in_every_format(spark, awkward_dir, tmp_path, file_format):
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    for name in ("sales_orders", "customer_segments"):
        original_df = Extracts(spark, awkward_dir)[name]
        original_df.write.save(
            f"{tmp_path}/{name}.{file_format}",
            file_format,
            header=True,
            escape='"',
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
            **whitespace_options,
        )
        reloaded_extracts = Extracts(spark, tmp_path, file_format)
        reloaded_extracts.check(name)
        assert_same_rows(reloaded_extracts[name], rows_of(original_df))


def test_large_orders_csv_is_split_into_multiple_partitions(
    spark, awkward_dir, tmp_path
):
    original_df = Extracts(spark, awkward_dir)["sales_orders"]
    original_df.coalesce(1).write.csv(f"{tmp_path}/sales_orders.csv", header=True)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        partition_ids_df = Extracts(spark, tmp_path, "csv")["sales_orders"].select(
            spark_partition_id()
        )
        assert (
            partition_ids_df.count() == original_df.count()
            and partition_ids_df.distinct().count() > 5
        )


def test_schema_check_reports_missing_and_mistyped_columns(spark, tmp_path):
    create_df(spark, "rep_id string", [("1",)]).write.parquet(
        f"{tmp_path}/reps.parquet"
    )
    with pytest.raises(
        SchemaMismatchError, match="rep_id should be bigint but is string.*rep_name"
    ):
        Extracts(spark, tmp_path).check("reps")


def test_timezone_aware_timestamps_are_read_as_utc(spark, tmp_path):
    timestamp = datetime(2024, 4, 7, 3, 30)
    tz_aware_table = pa.table(
        {"feed_id": [1], "changed_at": [timestamp.replace(tzinfo=UTC)], "payload": [""]}
    )
    pq.write_table(tz_aware_table, tmp_path / "order_feed.parquet")
    file_extracts = Extracts(spark, tmp_path)
    for extracts in file_extracts, file_extracts.replacing(
        order_feed=spark.createDataFrame(tz_aware_table)
    ):
        extracts.check("order_feed")
        assert rows_of(extracts["order_feed"]) == [(1, timestamp, "")]


def test_registered_views_reflect_later_writes(spark, warehouse):
    assert warehouse.register("sales").count() == 4
    for expected_count, day in enumerate((MAY, JUNE)):
        assert spark.table("sales.rep_thresholds").count() == expected_count
        row = (day, "Ana", "A", 1.0, 1, 1)
        warehouse.thresholds.replace_dates(
            create_df(spark, schemas.THRESHOLDS_SCHEMA, [row]), [day]
        )
    assert row in rows_of(spark.table("sales.rep_thresholds"))


def test_new_tables_expose_schema_to_plain_parquet_readers(spark, warehouse):
    warehouse.create()
    for table in warehouse.core_tables():
        assert spark.read.parquet(table.path).schema == table.schema
        assert table.read().isEmpty()


def test_date_partition_is_overwritten_even_by_empty_input(spark, warehouse):
    table = DatedTable(spark, warehouse.path("t"), DATED_SCHEMA)
    table.replace_dates(
        create_df(spark, DATED_SCHEMA, [(MAY, 1), (JUNE, 2)]), [MAY, JUNE]
    )
    table.replace_dates(create_df(spark, DATED_SCHEMA, [(JUNE, 3)]), [JUNE])
    assert_same_rows(table.read(), [(MAY, 1), (JUNE, 3)])

    table.replace_dates(create_df(spark, DATED_SCHEMA, []), [JUNE])
    assert_same_rows(
        spark.read.parquet(table.path).select("snapshot_date", "n"), [(MAY, 1)]
    )
    assert table.dates() == [MAY]
    assert table.is_complete(JUNE)


def test_failed_write_preserves_existing_partition(spark, warehouse):
    table = DatedTable(spark, warehouse.path("t"), DATED_SCHEMA)
    table.replace_dates(create_df(spark, DATED_SCHEMA, [(MAY, 1)]), [MAY])
    failing_df = create_materialized_df(
        spark, DATED_SCHEMA, [(MAY, 2), (MAY, 0)]
    ).withColumn("n", expr("10 div n"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace_dates(failing_df, [MAY])
    assert rows_of(table.read()) == [(MAY, 1)]


def test_directory_with_unrelated_files_is_not_overwritten(spark, warehouse):
    unrelated_file = Path(warehouse.path("segments"), "notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        warehouse.store("segments", create_df(spark, COUNTS_SCHEMA, []))
    assert unrelated_file.read_text() == "keep"


def add_up(old, changes):
    return (
        old.unionByName(changes)
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
        .filter("n != 0")
    )


def create_keyed_table(warehouse) -> MergeOnReadTable:
    return MergeOnReadTable(
        warehouse.spark, warehouse.path("t"), COUNTS_SCHEMA, ["key"]
    )


def list_data_files(warehouse) -> set[Path]:
    return set(Path(warehouse.root).rglob("*.parquet"))


def test_small_merge_writes_only_deltas_and_pushes_down_key_range(
    spark, warehouse, capsys
):
    create_keyed_table(warehouse).replace(
        spark.range(200_000).selectExpr("xxhash64(id) as key", "id as n")
    )
    files_before = list_data_files(warehouse)
    for path in Path(warehouse.path("t")).rglob("*.parquet"):
        keys = pq.read_table(path, partitioning=None)["key"].to_pylist()
        assert keys == sorted(keys)

    changes_df = create_materialized_df(
        spark, COUNTS_SCHEMA, [(key, 10**6) for key in keys[::97][:20]]
    )
    create_keyed_table(warehouse).merge(changes_df, add_up)
    assert files_before <= list_data_files(warehouse)
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in list_data_files(warehouse) - files_before
        )
        == 40
    )
    assert create_keyed_table(warehouse).read().filter("n >= 1000000").count() == 20
    assert "GreaterThanOrEqual(key," in get_query_plan(
        create_keyed_table(warehouse).rows_of(changes_df), capsys
    )


def test_delta_layers_stay_bounded_and_preserve_updates_and_deletes(
    spark, warehouse, large_scale
):
    rng = random.Random(1)
    table = create_keyed_table(warehouse)
    expected = Counter(range(2_000))
    table.replace(create_df(spark, COUNTS_SCHEMA, list(expected.items())))
    layer_counts = []
    for batch_size in (1_500, 1, 1, 3, 1, 400, 2, 1):
        changes = {
            key: rng.choice([-1, 1])
            for key in rng.sample(range(batch_size + 3), batch_size)
        }
        table.merge(
            create_materialized_df(spark, COUNTS_SCHEMA, list(changes.items())), add_up
        )
        expected.update(changes)
        assert_same_rows(table.read(), [row for row in expected.items() if row[1]])
        layer_counts.append(
            len(
                {
                    path.parent
                    for path in Path(f"{table.folder.path}_changes").rglob("*.parquet")
                }
            )
        )
    assert 1 < max(layer_counts) <= 3
    table.compact()
    compacted_df = spark.read.parquet(warehouse.path("t")).select("key", "n")
    assert_same_rows(compacted_df, [row for row in expected.items() if row[1]])


def test_merge_can_delete_all_rows(spark, warehouse):
    table = create_keyed_table(warehouse)
    table.merge(create_materialized_df(spark, COUNTS_SCHEMA, [(7, 1)]), add_up)
    table.merge(create_materialized_df(spark, COUNTS_SCHEMA, [(7, -1)]), add_up)
    assert rows_of(table.read()) == []


@pytest.mark.parametrize("writes_done", [1, 2, 3])
def test_batch_is_applied_exactly_once_after_compaction_crash(
    spark, warehouse, writes_done
):
    changes_df = create_materialized_df(spark, COUNTS_SCHEMA, [(1, 1)])
    original_method = PartitionedTable.replace_partitions
    with at_scale(spark):
        create_keyed_table(warehouse).merge(
            create_materialized_df(spark, COUNTS_SCHEMA, [(1, 1), (2, 5)]),
            add_up,
            batch_id=0,
        )
    write_counter = count(1)

    def crash(*args):
        original_method(*args)
        if next(write_counter) == writes_done:
            raise Crash

    with patch.object(PartitionedTable, "replace_partitions", crash), pytest.raises(
        Crash
    ):
        create_keyed_table(warehouse).merge(changes_df, add_up, batch_id=1)
    for batch_id in (1, 2):
        create_keyed_table(warehouse).merge(changes_df, add_up, batch_id)
        assert_same_rows(
            create_keyed_table(warehouse).read(), [(1, 1 + batch_id), (2, 5)]
        )


@pytest.mark.parametrize(
    "owner, step", [(Table, "replace"), (PartitionedTable, "replace_partitions")]
)
@pytest.mark.parametrize("is_done", [False, True])
def test_batch_is_applied_exactly_once_after_merge_crash(
    spark, warehouse, owner, step, is_done
):
    changes_df = create_materialized_df(spark, COUNTS_SCHEMA, [(1, 1), (2, 1)])
    create_keyed_table(warehouse).merge(changes_df, add_up, batch_id=0)
    original_method = getattr(owner, step)

    def crash(*args):
        if is_done:
            original_method(*args)
        raise Crash

    with patch.object(owner, step, crash), pytest.raises(Crash):
        create_keyed_table(warehouse).merge(changes_df, add_up, batch_id=1)
    for _ in range(2):
        create_keyed_table(warehouse).merge(changes_df, add_up, batch_id=1)
        assert_same_rows(create_keyed_table(warehouse).read(), [(1, 2), (2, 2)])


@pytest.mark.parametrize("note", ["_staged_merge", "_published_merge"])
def test_batch_is_applied_exactly_once_after_truncated_commit_marker(
    spark, warehouse, note
):
    changes_df = create_materialized_df(spark, COUNTS_SCHEMA, [(1, 1)])
    create_keyed_table(warehouse).merge(changes_df, add_up, batch_id=0)
    original_write = Folder.write

    def truncate_marker_and_crash(folder, name, content):
        original_write(folder, name, content[:10] if name == note else content)
        if name == note:
            raise Crash

    with patch.object(Folder, "write", truncate_marker_and_crash), pytest.raises(Crash):
        create_keyed_table(warehouse).merge(changes_df, add_up, batch_id=1)
    create_keyed_table(warehouse).merge(changes_df, add_up, batch_id=1)
    assert rows_of(create_keyed_table(warehouse).read()) == [(1, 2)]


def test_scratch_scope_removes_only_its_own_directories(spark):
    outer_dir = Path(ScratchFolder(spark).path)
    with scratch_scope():
        scoped_dir = Path(ScratchFolder(spark).path)
        assert scoped_dir.exists()
    assert outer_dir.exists() and not scoped_dir.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ScratchFolder(cluster_session)
