"""Streaming jobs on the raw feed, where a message may replace an earlier version of an order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tierwise.functions.dates import elapsed_days
from tierwise.functions.money import money_sum
from tierwise.operators import feed
from tierwise.operators.metrics import look_back
from tierwise.plans.feed import CurrentOrdersTable
from tierwise.plans.scoring import ScoringPlan
from tierwise.sources.scratch import materialize
from tierwise.sources.warehouse import Warehouse
from tierwise.streaming.job import (
    BatchLog,
    PlannedStreamJob,
    StreamJob,
    arrivals,
    append_new_id_rows,
)

FEED_ORDERS_SCHEMA = """
    order_id bigint, feed_id bigint, changed_at timestamp_ntz, ordered_at timestamp_ntz,
    contact_id bigint, currency_id bigint, amount double, rep_id bigint, state string,
    company_id bigint, n_versions bigint"""
REJECTED_MESSAGES_SCHEMA = "feed_id bigint, reason string, payload string"
AMENDED_METRICS_SCHEMA = """
    customer_id bigint, segment string, active boolean, recency_days bigint, frequency bigint,
    monetary double, window_days bigint,
    days array<struct<days_ago: bigint, n_orders: bigint, volume: double>>"""
_INITIAL_BATCH_ID = -1


class FeedUpsertStream(StreamJob):
    """Upserts the latest version of each order in the feed and quarantines invalid messages."""

    name = "live_feed_orders"
    source = "order_feed"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.orders = self.keyed_table(self.name, FEED_ORDERS_SCHEMA, "order_id")
        quarantine_path = warehouse.path("quarantine/live_order_messages")
        self.quarantine = BatchLog(
            self.spark, quarantine_path, REJECTED_MESSAGES_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        messages = feed.decode_messages(stream).drop(
            "contact_name", "currency_name", "rep_name"
        )
        return append_new_id_rows(messages, stream.select("feed_id"))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        new_messages = arrivals(batch, "feed_id").filter("is_new")
        self.quarantine.append(feed.filter_rejected_messages(new_messages), batch_id)
        updates = feed.get_latest_versions(
            feed.filter_valid_messages(new_messages), count("*").alias("n_versions")
        )
        self.orders.merge(materialize(updates), _merge_latest_versions, batch_id)

    def read(self) -> DataFrame:
        return self.orders.read()


class AmendedMetricsStream(PlannedStreamJob):
    """Maintains customer metrics as orders are edited, cancelled, redated or reassigned.

    An update retracts the stored version's contribution and adds the new version's. Recency cannot
    be retracted, so each customer's row also holds daily totals for its window. That array is
    bounded even for the busiest customer, and it avoids rescanning historical orders.
    """

    name = "live_amended_metrics"
    source = "order_feed"

    def __init__(self, plan: ScoringPlan, warehouse: Warehouse):
        """Open the job's tables, bootstrapping them from the order extract on the first run."""
        super().__init__(plan, warehouse)
        self.orders = CurrentOrdersTable(warehouse, "live_amended_orders")
        self.customers = self.keyed_table(
            self.name, AMENDED_METRICS_SCHEMA, "customer_id"
        )
        self._roster = plan.roster.select("customer_id", "segment", "window_days")
        if not self.customers.has_merged(_INITIAL_BATCH_ID):
            self._store_starting_point()

    def prepare(self, stream: DataFrame) -> DataFrame:
        messages = feed.filter_valid_messages(feed.decode_messages(stream))
        return messages.select("order_id", *feed.VERSION_COLUMNS, *feed.ORDER_FIELDS)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.report_orders_ahead(batch, batch_id)
        # Merge customers first: once the orders are merged, a retried batch yields no changes.
        changes = self.orders.news_in(materialize(feed.get_latest_versions(batch)))
        signed_versions = changes.unpivot(
            "order_id", ["old", "new"], "role", "version"
        ).selectExpr("order_id", "version.*", "if(role = 'new', 1, -1) as sign")
        self.customers.merge(
            materialize(self._daily_totals(signed_versions)), _apply_changes, batch_id
        )
        self.orders.apply(changes)

    def read(self) -> DataFrame:
        return self.customers.read().drop("window_days", "days")

    def _store_starting_point(self) -> None:
        self.orders.start_from(self.plan.extracts["sales_orders"])
        totals = self._daily_totals(self.orders.read().withColumn("sign", lit(1)))
        initial_metrics = _aggregate_metrics(
            totals.unionByName(self._roster, allowMissingColumns=True)
        )
        self.customers.replace(initial_metrics, _INITIAL_BATCH_ID)

    def _daily_totals(self, signed_versions: DataFrame) -> DataFrame:
        """Aggregate signed order versions into daily deltas within each customer's window."""
        plan = self.plan
        customer_orders = self.lookups.credit(plan.qualifying(signed_versions))
        in_window = look_back(customer_orders, [plan.as_of], plan.lookback_days).filter(
            "age <= window_days"
        )
        return (
            plan.rates.convert(in_window)
            .withColumn("days_ago", elapsed_days("ordered_at", plan.as_of))
            .groupBy(*self._roster.columns, "days_ago")
            .agg(
                F.sum("sign").alias("n_orders"),
                money_sum("amount", "sign").alias("volume"),
            )
        )


def _merge_latest_versions(stored: DataFrame, updates: DataFrame) -> DataFrame:
    return feed.get_latest_versions(
        stored.unionByName(updates), F.sum("n_versions").alias("n_versions")
    )


def _apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    customer_cols = ["customer_id", "segment", "window_days"]
    return _aggregate_metrics(
        stored.select(*customer_cols, inline("days"))
        .unionByName(changes)
        .repartition("customer_id")
        .groupBy(*customer_cols, "days_ago")
        .agg(F.sum("n_orders").alias("n_orders"), money_sum("volume").alias("volume"))
    )


def _aggregate_metrics(daily_totals: DataFrame) -> DataFrame:
    has_orders = col("n_orders") > 0
    frequency = zeroifnull(F.sum("n_orders"))
    recency = F.min(when(has_orders, col("days_ago")))
    day_struct = when(has_orders, struct("days_ago", "n_orders", "volume"))
    return daily_totals.groupBy("customer_id", "segment", "window_days").agg(
        (frequency > 0).alias("active"),
        coalesce(recency, "window_days").alias("recency_days"),
        frequency.alias("frequency"),
        money_sum("volume").alias("monetary"),
        collect_list(day_struct).alias("days"),
    )
