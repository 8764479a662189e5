"""Batch jobs that ingest the raw order feed, merge it into orders and rescore customers."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tierwise.analytics.history import diff_snapshot_versions
from tierwise.operators import feed
from tierwise.plans.scoring import ScoringPlan
from tierwise.plans.scoring_run import publish_scores
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.sources.extracts import Extracts
from tierwise.sources.keyed import MergeOnReadTable
from tierwise.sources.scratch import materialize, scratch_scope
from tierwise.sources.warehouse import Warehouse

CURRENT_ORDERS_SCHEMA = """
    order_id bigint, ordered_at timestamp_ntz, contact_id bigint, currency_id bigint,
    amount double, rep_id bigint, state string, company_id bigint, origin string,
    changed_at timestamp_ntz, feed_id bigint"""
_STARTED_FILE = "_started"


def ingest_feed(raw_feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Decode and deduplicate messages, quarantine invalid ones, and write and return the rest."""
    with scratch_scope():
        messages = materialize(feed.decode_messages(raw_feed).distinct())
        quarantine_messages(feed.filter_rejected_messages(messages), warehouse)
        return warehouse.store(
            "order_messages", feed.filter_valid_messages(messages).drop("currency_name")
        )


def quarantine_messages(rejected_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the quarantine table with the rejected messages and return the stored rows."""
    return warehouse.store("quarantine/order_messages", rejected_df)


class CurrentOrdersTable:
    """A persisted table holding the latest version of each order.

    Each row records the version of its source message, so message batches can be split, reordered
    or replayed without changing the result.
    """

    def __init__(self, warehouse: Warehouse, name: str = "current_orders"):
        path = warehouse.path(name)
        self._table = MergeOnReadTable(
            warehouse.spark, path, CURRENT_ORDERS_SCHEMA, ["order_id"]
        )

    def start_from(self, sales_orders: DataFrame) -> None:
        """Overwrite the table with the deduplicated orders from the extract."""
        orders = sales_orders.select("order_id", *feed.ORDER_FIELDS).distinct()
        null_version_columns = dict.fromkeys(feed.VERSION_COLUMNS, lit(None))
        self._table.replace(
            orders.withColumns({"origin": lit("kept"), **null_version_columns})
        )
        self._table.folder.write(_STARTED_FILE)

    def has_started(self) -> bool:
        """Return whether ``start_from`` has completed at least once."""
        return self._table.folder.has(_STARTED_FILE)

    def merge_feed(self, raw_feed: DataFrame) -> None:
        """Upsert the valid messages in a raw batch. Replaying a batch writes nothing."""
        with scratch_scope():
            self.apply(self.news_in(materialize_latest_edits(raw_feed)))

    def news_in(self, edits: DataFrame) -> DataFrame:
        """Return edits newer than the stored rows, with the ``new`` and any ``old`` version.

        Args:
            edits: Materialized, decoded order versions, at most one per order.
        """
        version = struct(*feed.VERSION_COLUMNS, *feed.ORDER_FIELDS)
        existing_df = self._table.rows_of(edits)
        in_extract = col("origin").isin("kept", "updated")
        # Nulls sort first in a struct, so any message is newer than an extract row or missing row.
        return materialize(
            edits.select("order_id", version.alias("new"))
            .join(
                existing_df.select("order_id", version.alias("old"), "origin"),
                "order_id",
                "left",
            )
            .filter(
                "struct(new.changed_at, new.feed_id) > struct(old.changed_at, old.feed_id)"
            )
            .withColumn("origin", when(in_extract, "updated").otherwise("inserted"))
        )

    def apply(self, changes: DataFrame) -> None:
        """Upsert the changes returned by ``news_in``."""
        self._table.upsert(changes.select("order_id", "new.*", "origin"))

    def compact(self) -> None:
        """Compact recent edits into the table directory so any Parquet reader can read it."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the orders with ``origin``: 'kept' from the extract, 'updated' or 'inserted'."""
        return self._table.read().drop(*feed.VERSION_COLUMNS)


def materialize_latest_edits(raw_feed: DataFrame) -> DataFrame:
    """Materialize the latest valid version of each order in the feed."""
    return materialize(
        feed.get_latest_versions(
            feed.filter_valid_messages(feed.decode_messages(raw_feed))
        )
    )


def rescore_after_feed(
    extracts: Extracts, warehouse: Warehouse, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rescore an existing snapshot with the feed applied and return the changed customers.

    All customers are rescored, since one edit can shift the percentiles and thresholds of others.
    An edit replaces a whole order, so each order counts once even if duplicated in the extract.
    If the stored snapshot included duplicate amounts, their removal also appears as a change.
    Order facts correspond to the latest snapshot and are overwritten when that date is rescored.
    """
    if not warehouse.snapshots.is_complete(as_of):
        raise ValueError(
            f"the warehouse holds no snapshot of {as_of} to bring up to date"
        )
    rules = replace(rules, repeats_add_money=False)
    with scratch_scope():
        merged_orders = feed.upsert_orders(
            extracts["sales_orders"], materialize_latest_edits(extracts["order_feed"])
        )
        orders = materialize(
            ScoringPlan(extracts, as_of, rules).qualifying(merged_orders)
        )
        plan = ScoringPlan(extracts.replacing(sales_orders=orders), as_of, rules)
        old_snapshot = warehouse.snapshots.read_partitions([as_of])
        compare_columns = ("rep_name", "recency_days", "frequency", "monetary", "tier")
        changes = diff_snapshot_versions(
            {"before": old_snapshot, "after": plan.scored}, compare_columns
        )
        # Write the diff first, because publishing overwrites the snapshot it reads from.
        stored_changes = warehouse.store("rescore_changes", changes.drop("segment"))
        if (
            warehouse.snapshots.dates()[-1:] == [as_of]
            and warehouse.order_facts.partitions()
        ):
            warehouse.order_facts.replace(plan.order_facts)
        publish_scores(plan, warehouse)
        return stored_changes
