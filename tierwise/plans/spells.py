"""SCD Type 2 tier history: one row per spell, a customer's continuous period in a segment and tier."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    inline,
    lit,
    row_number,
    struct,
    try_element_at,
    when,
)

from tierwise.operators.dated import (
    repartition_by_customer,
    estimate_partitions_for_snapshots,
)
from tierwise.sources.keyed import StagedMergeTable
from tierwise.sources.warehouse import Warehouse

SPELLS_SCHEMA = """
    customer_id bigint, valid_from date, valid_to date, segment string, tier string,
    n_snapshots bigint, is_current boolean"""
_OPEN_PARTITION = "open"


def update_spells(warehouse: Warehouse, rebuild: bool = False) -> DataFrame:
    """Incrementally merge new snapshots into the spell table, or build it on the first run.

    Args:
        rebuild: Force a full rebuild. Required after an older date is rerun or backfilled.
    """
    history = SpellHistory(warehouse)
    dates = warehouse.snapshots.dates()
    if not rebuild and (latest_date := history.newest_date()) is not None:
        for snapshot_date in dates:
            if snapshot_date >= latest_date:
                history.add(warehouse.snapshots.read(), snapshot_date)
    elif dates:
        history.rebuild(warehouse.snapshots.read(), dates)
    return history.read()


class _SpellTable(StagedMergeTable):
    """Merge table that range-partitions large writes explicitly.

    Open spells share one partition and compress too well for Spark to split it early enough.
    """

    def _gathered(self, df: DataFrame) -> DataFrame:
        if num_partitions := estimate_partitions_for_snapshots(df):
            return df.repartitionByRange(num_partitions, "valid_to", "customer_id")
        return super()._gathered(df)


class SpellHistory:
    """The ``tier_spells`` table.

    It is partitioned by spell end date, so adding a snapshot rewrites only the open spells and
    never reads the closed ones.
    """

    def __init__(self, warehouse: Warehouse):
        partition_expr = coalesce(col("valid_to").cast("string"), lit(_OPEN_PARTITION))
        path = warehouse.path("tier_spells")
        self.table = _SpellTable(
            warehouse.spark, path, SPELLS_SCHEMA, "ended", partition_expr
        )
        self.table.create()

    def rebuild(self, snapshots: DataFrame, dates: Sequence[date]) -> None:
        """Overwrite the table with spells built from the snapshots for ``dates``."""
        dates = sorted(dates)
        self.table.recover()
        spells = build_spells(snapshots, dates)
        self.table.rewrite(spells, self.table.partitions(), dates[-1].toordinal())

    def add(self, snapshots: DataFrame, snapshot_date: date) -> None:
        """Merge the snapshot for ``snapshot_date``, extending, closing and opening spells.

        Adding the latest date again rolls it back first, so the merge is idempotent and a
        corrected snapshot replaces the original. An older date requires a ``rebuild``.
        """
        latest_date = self.newest_date()
        if latest_date is not None and snapshot_date < latest_date:
            raise ValueError(
                f"spells already reach {latest_date}, past {snapshot_date}"
            )
        spells = self.table.read_partitions([_OPEN_PARTITION, snapshot_date])
        if latest_date == snapshot_date:
            spells = _roll_back_snapshot(spells, snapshot_date)
        tiers = snapshots.filter(col("snapshot_date") == snapshot_date)
        self.table.rewrite(
            _apply_snapshot(spells, tiers, snapshot_date),
            [_OPEN_PARTITION, snapshot_date],
            snapshot_date.toordinal(),
        )

    def newest_date(self) -> date | None:
        """Return the latest snapshot date merged into the table, if any."""
        ordinal = self.table.recover()
        return None if ordinal is None else date.fromordinal(ordinal)

    def read(self) -> DataFrame:
        """Read all spells. ``valid_to`` is the first snapshot date after a spell, or null if open."""
        return self.table.read()


def build_spells(snapshots: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Collapse consecutive snapshots with the same segment and tier. ``dates`` must be ascending."""
    date_array = lit(list(dates))
    date_index = col("step")
    # Gaps and islands: the date index minus the row number is constant within a spell.
    island_id = date_index - row_number().over(
        Window.partitionBy("customer_id", "segment", "tier").orderBy(date_index)
    )
    tiers = snapshots.filter(col("snapshot_date").isin(list(dates)))
    return (
        repartition_by_customer(tiers, estimate_partitions_for_snapshots(tiers))
        .withColumn(
            "step", array_position(date_array, col("snapshot_date")).cast("int")
        )
        .withColumn("run", island_id)
        .groupBy("customer_id", "segment", "tier", "run")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            try_element_at(date_array, F.max(date_index) + 1).alias("valid_to"),
            count("*").alias("n_snapshots"),
            (F.max(date_index) == len(dates)).alias("is_current"),
        )
        .drop("run")
    )


def _roll_back_snapshot(spells: DataFrame, snapshot_date: date) -> DataFrame:
    """Restore the spells open before ``snapshot_date`` from those it left open or closed."""
    previous_count = col("n_snapshots") - col("is_current").cast("long")
    return spells.filter(col("valid_from") < snapshot_date).withColumn(
        "n_snapshots", previous_count
    )


def _apply_snapshot(
    open_spells: DataFrame, tiers: DataFrame, snapshot_date: date
) -> DataFrame:
    state = struct("segment", "tier")
    old_state = col("was")
    new_state = col("now")
    n_snapshots = col("n_snapshots")
    existing = open_spells.select(
        "customer_id", "valid_from", n_snapshots, state.alias("was")
    )
    incoming = tiers.select("customer_id", state.alias("now"))
    num_partitions = estimate_partitions_for_snapshots(tiers)
    joined = repartition_by_customer(existing, num_partitions).join(
        repartition_by_customer(incoming, num_partitions), "customer_id", "full"
    )
    is_unchanged = old_state.eqNullSafe(new_state)
    closed_spell = struct(
        old_state.alias("state"),
        "valid_from",
        lit(snapshot_date).alias("valid_to"),
        n_snapshots,
    )
    current_spell = struct(
        new_state.alias("state"),
        when(is_unchanged, col("valid_from"))
        .otherwise(snapshot_date)
        .alias("valid_from"),
        lit(None).cast("date").alias("valid_to"),
        when(is_unchanged, n_snapshots + 1).otherwise(1).alias("n_snapshots"),
    )
    return (
        joined.select(
            "customer_id",
            inline(array(when(~is_unchanged, closed_spell), current_spell)),
        )
        .filter("state is not null")
        .select("*", "state.*", col("valid_to").isNull().alias("is_current"))
    )
