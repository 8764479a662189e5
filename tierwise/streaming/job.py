"""Shared infrastructure for streaming jobs: checkpoints, state and idempotent micro-batches."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from tierwise.functions.dates import is_on_or_before
from tierwise.operators import orders
from tierwise.operators.joins import HotKeys, join_dimension
from tierwise.operators.reps import with_own_rep
from tierwise.plans.scoring import ScoringPlan
from tierwise.session import default_settings
from tierwise.sources import schemas
from tierwise.sources.folders import Folder, iter_file_sizes
from tierwise.sources.keyed import (
    MergeOnReadTable,
    StagedMergeTable,
    build_key_range_filter,
)
from tierwise.sources.scratch import materialize, scratch_scope
from tierwise.sources.tables import Table
from tierwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOG_PART_BYTES = 16 << 20
_JOB_PARAMS_FILE = "_terms"
_AS_OF_FILE = "_as_of"

# State has one entry per order, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for streaming jobs whose micro-batches update warehouse tables.

    Spark retries the last batch after a crash, so ``update`` must be idempotent, even after a
    partial write. The checkpoint is stored in the warehouse and must be kept with its tables.
    """

    name: str
    source: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self._keyed_tables: list[MergeOnReadTable] = []

    def read_source(self, folder: str, **options) -> DataFrame:
        """Stream Parquet files from a folder, using the source table's declared schema."""
        schema = schemas.EXTRACT_SCHEMAS[self.source]
        return self.spark.readStream.load(folder, "parquet", schema, **options)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job.

        Args:
            every: A trigger interval such as '5 minutes'. If omitted, the job processes all
                available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation", self.warehouse.path(f"checkpoints/{self.name}")
            )
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        with default_settings(self.spark, _STATE_STORE_DEFAULTS):
            return writer.start()

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations: filtering, decoding and deduplication."""

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one materialized batch of prepared rows to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def keyed_table(self, name: str, schema: str, *key: str) -> MergeOnReadTable:
        """Open one of the job's tables, creating it if it is missing."""
        self._keyed_tables.append(
            MergeOnReadTable(self.spark, self.warehouse.path(name), schema, key)
        )
        return self._keyed_tables[-1]

    def compact(self) -> None:
        """Compact the tables so plain Parquet readers see current data. The job must be stopped."""
        for table in self._keyed_tables:
            table.compact()

    def hold_to(self, job_params: str) -> None:
        """Record the job's parameters on the first run, and raise if they differ on a restart."""
        folder = Folder(self.spark, self.warehouse.path(f"lookups/{self.name}"))
        if not (stored_params := folder.read(_JOB_PARAMS_FILE).decode()):
            folder.write(_JOB_PARAMS_FILE, job_params.encode())
        elif stored_params != job_params:
            raise ValueError(
                f"{self.name} holds totals for {stored_params}; use a new warehouse"
            )

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch once and read it back in the job's own session, because Spark
        # disables adaptive query execution in the session of a stateful stream.
        with scratch_scope():
            self.update(materialize(batch, self.spark), batch_id)
        log.info("%s applied batch %d", self.name, batch_id)


class PlannedStreamJob(StreamJob):
    """A streaming job that takes its as-of date, rules and static tables from a scoring plan.

    Its running aggregates depend on all three, so none may change during the job's lifetime.
    """

    shared_stages = ("windows", "rates")

    def __init__(self, plan: ScoringPlan, warehouse: Warehouse):
        if len(plan.dates) > 1:
            raise ValueError("a stream keeps its results for one as-of date")
        super().__init__(warehouse)
        self.plan = plan
        self.hold_to(f"{plan.as_of} and {plan.rules}")
        self.lookups = Lookups(plan, warehouse.path(f"lookups/{self.name}"))
        # All batches share these stages, so compute them outside the first batch's scratch scope.
        plan.prepare(*self.shared_stages)

    def report_orders_ahead(self, df: DataFrame, batch_id: int) -> None:
        """Log a warning if any sales are excluded for being dated after the as-of date."""
        is_future_sale = orders.is_sale(self.plan.rules) & ~is_on_or_before(
            "ordered_at", self.plan.as_of
        )
        if (
            future_count := df.filter(is_future_sale)
            .select("order_id")
            .distinct()
            .count()
        ):
            message = "%s leaves out %d orders of batch %d that are dated after %s"
            log.warning(message, self.name, future_count, batch_id, self.plan.as_of)


class Lookups:
    """Static lookup tables for a plan's as-of date, persisted for reuse across batches."""

    def __init__(self, plan: ScoringPlan, path: str):
        self._plan, self._path = plan, path

    @cached_property
    def roster(self) -> DataFrame:
        """The customers to score, with their policy and their own rep."""
        plan = self._plan
        return self._stored(
            "roster", lambda: with_own_rep(plan.roster, plan.extracts["contacts"])
        )

    def credit(self, df: DataFrame) -> DataFrame:
        """Join materialized orders to their customer, segment and policy, if any.

        Only orders of segmented customers are kept. A small batch is broadcast, and a key range
        filter skips the Parquet pages of the sorted contact lookup that cannot match it.
        """
        pruned_lookup = self._directory.filter(build_key_range_filter(df, "contact_id"))
        return join_dimension(
            df, pruned_lookup, ["contact_id"], "inner", identity="order_id"
        )

    @cached_property
    def _directory(self) -> DataFrame:
        def build_lookup() -> DataFrame:
            segmented = self._plan.listed.filter("segment is not null")
            policies = segmented.select(
                "customer_id", "segment", "window_days", "recency_limit"
            )
            return orders.build_contact_lookup(
                self._plan.extracts["contacts"], policies
            )

        return self._stored("directory", lambda: build_lookup().orderBy("contact_id"))

    def _stored(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        spark = self._plan.extracts.spark
        path = f"{self._path}/{name}"
        as_of = str(self._plan.as_of)
        if Folder(spark, path).read(_AS_OF_FILE).decode() == as_of:
            return spark.read.parquet(path)
        df = build_fn()
        table = Table(spark, path, df.schema)
        table.replace(df)
        table.folder.write(_AS_OF_FILE, as_of.encode())
        return table.read()


class BatchLog(StagedMergeTable):
    """An append-only table that writes each micro-batch exactly once.

    Batches are added to the last partition until it reaches ``LOG_PART_BYTES``, so the file count
    grows with data volume rather than with the number of batches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, f"{schema}, part int", "part")
        self.create()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless it has already been committed."""
        if (last_batch_id := self.recover()) is not None and batch_id <= last_batch_id:
            return
        partition_id = max(map(int, self.partitions()), default=-1)
        if (
            partition_id < 0
            or self.folder.size(f"part={partition_id}") >= LOG_PART_BYTES
        ):
            partition_id += 1
        new_rows = self.conform(df.withColumn("part", lit(partition_id)))
        self.rewrite(
            self.read_partitions([partition_id]).union(new_rows),
            [partition_id],
            batch_id,
        )

    def read(self) -> DataFrame:
        return super().read().drop("part")

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Coalesce the staged files. All rows belong to one partition, so no shuffle is needed."""
        return df.coalesce(max(1, ceil(sum(iter_file_sizes(df)) / LOG_PART_BYTES)))


def append_new_id_rows(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Append to each batch of ``df`` one ``new_id`` row per id not seen in an earlier batch.

    This is ``dropDuplicates`` on the single column of ``ids``, written as an aggregation in
    'update' mode. Partial aggregation combines duplicates before the shuffle, so a hot key does
    not skew one task, and the state is keyed by id with no row payload. ``current_timestamp`` is
    fixed per batch, even on a retry, so an id is new while all its duplicates share one timestamp.

    There is no watermark, because duplicates and late orders may arrive after any delay.
    """
    new_ids = (
        ids.toDF("new_id")
        .withColumn("stamp", current_timestamp())
        .groupBy("new_id")
        .agg((F.min("stamp") == F.max("stamp")).alias("is_new"))
        .filter("is_new")
    )
    return df.unionByName(new_ids.select("new_id"), allowMissingColumns=True)


def arrivals(batch: DataFrame, identity: str) -> DataFrame:
    """Materialize the result of ``deduplicate_batch`` for jobs that read it more than once."""
    return materialize(deduplicate_batch(batch, identity))


def deduplicate_batch(batch: DataFrame, identity: str) -> DataFrame:
    """Deduplicate a materialized ``append_new_id_rows`` batch, adding ``copies`` and ``is_new``.

    Rows are shuffled once: the duplicate count and the join to the new ids share a partitioning.
    Only hot keys are pre-aggregated before that, to avoid skewing a single task.
    """
    new_ids = batch.filter("new_id is not null").selectExpr(
        f"new_id as {identity}", "true as is_new"
    )
    data_rows = batch.filter("new_id is null").drop("new_id")

    def sum_copies(df: DataFrame) -> DataFrame:
        return df.groupBy(*data_rows.columns).agg(F.sum("copies").alias("copies"))

    counted = data_rows.withColumn("copies", lit(1))
    if (is_hot_key := HotKeys(data_rows, identity).is_hot) is not None:
        counted = counted.filter(~is_hot_key).unionByName(
            sum_copies(counted.filter(is_hot_key))
        )
    deduplicated = sum_copies(counted.repartition(identity))
    return deduplicated.join(new_ids, identity, "left").fillna({"is_new": False})
