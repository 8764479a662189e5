"""Streaming jobs on new order rows. The other tables and the as-of date are fixed by a plan.

The jobs update their results incrementally and never reread orders from earlier batches.
"""

from abc import abstractmethod
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    sort_array,
    zeroifnull,
)

from tierwise.analytics.history import find_lapses
from tierwise.functions.dates import truncate_to_date, start_of_day
from tierwise.functions.money import money_sum
from tierwise.operators.orders import is_sale
from tierwise.plans.scoring import ScoringPlan
from tierwise.sources import schemas
from tierwise.sources.scratch import materialize
from tierwise.sources.warehouse import Warehouse
from tierwise.streaming.job import (
    BatchLog,
    PlannedStreamJob,
    arrivals,
    append_new_id_rows,
)
from tierwise.streaming.totals import CUSTOMER_TOTALS_SCHEMA, RunningTotals

LATE_AFTER_HOURS = 24

LIVE_TIERS_SCHEMA = """
    snapshot_date date, customer_id bigint, rep_name string, segment string,
    r_score bigint, f_score bigint, m_score bigint, tier string"""
DAILY_VOLUME_SCHEMA = """
    segment string, order_day date, n_orders bigint, n_buyers bigint, n_late bigint,
    volume double"""
DAILY_BUYERS_SCHEMA = "order_day date, customer_id bigint"
PURCHASE_DAYS_SCHEMA = (
    "customer_id bigint, segment string, recency_limit bigint, marks array<date>"
)
LAPSE_ALERTS_SCHEMA = """
    customer_id bigint, last_purchase date, segment string, returned_on date,
    silent_days bigint"""


class OrderStream(PlannedStreamJob):
    """Base class for ``sales_orders`` jobs. State holds the order ids in the lookback window."""

    source = "sales_orders"

    def prepare(self, stream: DataFrame) -> DataFrame:
        order_ids = self.plan.qualifying(stream).select("order_id")
        return append_new_id_rows(self.from_lookback_on(stream), order_ids)

    def from_lookback_on(self, stream: DataFrame) -> DataFrame:
        """Filter to sales since the lookback start, including those dated after the as-of date."""
        is_since_start = col("ordered_at") >= start_of_day(self.plan.lookback_start)
        return stream.filter(is_sale(self.plan.rules) & is_since_start)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.report_orders_ahead(batch, batch_id)
        self.add(self.plan.qualifying(self.orders_in(batch)), batch_id)

    def orders_in(self, batch: DataFrame) -> DataFrame:
        """Deduplicate a batch's orders, adding a ``copies`` count and an ``is_new`` flag."""
        return arrivals(batch, "order_id")

    @abstractmethod
    def add(self, orders: DataFrame, batch_id: int) -> None:
        """Apply a batch's qualifying orders to the job's tables."""

    def new_facts(self, orders: DataFrame) -> DataFrame:
        """Return the new orders of segmented customers, with currency conversion applied."""
        return self.plan.convert(self.lookups.credit(orders.filter("is_new")))


class OrderFactsStream(OrderStream):
    """Appends each order to a fact table exactly once, however late its duplicates arrive."""

    name = "live_order_facts"

    def __init__(self, plan: ScoringPlan, warehouse: Warehouse):
        super().__init__(plan, warehouse)
        self.facts = BatchLog(
            self.spark, warehouse.path(self.name), schemas.ORDER_FACTS_SCHEMA
        )

    def add(self, orders: DataFrame, batch_id: int) -> None:
        self.facts.append(self.new_facts(orders), batch_id)

    def read(self) -> DataFrame:
        return self.facts.read()


class CustomerMetricsStream(OrderStream):
    """Maintains one row of running recency, frequency and spend per customer."""

    name = "live_customer_metrics"

    def __init__(self, plan: ScoringPlan, warehouse: Warehouse):
        super().__init__(plan, warehouse)
        table = self.keyed_table(self.name, CUSTOMER_TOTALS_SCHEMA, "customer_id")
        self.totals = RunningTotals(plan, self.lookups, table)

    def add(self, orders: DataFrame, batch_id: int) -> None:
        self.totals.add(orders, batch_id)

    def read(self) -> DataFrame:
        return (
            self.totals.table.read()
            .filter("frequency > 0")
            .drop("last_order_id", "last_rep_id")
        )


class TierRefreshStream(CustomerMetricsStream):
    """Refreshes every customer's tier from the running totals after each batch."""

    name = "live_tier_totals"

    def __init__(self, plan: ScoringPlan, warehouse: Warehouse):
        super().__init__(plan, warehouse)
        self.tiers = self.keyed_table("live_tiers", LIVE_TIERS_SCHEMA, "customer_id")

    def add(self, orders: DataFrame, batch_id: int) -> None:
        super().add(orders, batch_id)
        self.totals.publish_changed_scores(self.tiers, batch_id)

    def read(self) -> DataFrame:
        return self.tiers.read().drop("snapshot_date")


class DailyVolumeStream(OrderStream):
    """Aggregates orders, buyers and volume per segment and order day, including late orders."""

    name = "live_daily_volume"

    def __init__(self, plan: ScoringPlan, warehouse: Warehouse):
        super().__init__(plan, warehouse)
        self.days = self.keyed_table(
            self.name, DAILY_VOLUME_SCHEMA, "order_day", "segment"
        )
        self.buyers = self.keyed_table(
            "live_daily_buyers", DAILY_BUYERS_SCHEMA, "order_day", "customer_id"
        )

    def add(self, orders: DataFrame, batch_id: int) -> None:
        is_late = expr(f"recorded_at > ordered_at + interval {LATE_AFTER_HOURS} hours")
        buyer_totals = materialize(
            self.new_facts(orders)
            .groupBy(
                "segment",
                truncate_to_date("ordered_at").alias("order_day"),
                "customer_id",
            )
            .agg(
                count("*").alias("n_orders"),
                count_if(is_late).alias("n_late"),
                money_sum("amount").alias("volume"),
            )
        )
        # Count each buyer once per day, in the first batch with one of their orders for that day.
        # Merge daily totals first: once the buyers are upserted, a retry finds no new buyers.
        existing_buyers = self.buyers.rows_of(buyer_totals).withColumn(
            "n_buyers", lit(0)
        )
        deltas = buyer_totals.join(existing_buyers, self.buyers.key, "left").fillna(
            {"n_buyers": 1}
        )
        self.days.merge(
            materialize(_aggregate_daily_volume(deltas)),
            _aggregate_daily_volume,
            batch_id,
        )
        self.buyers.upsert(buyer_totals, batch_id)

    def read(self) -> DataFrame:
        return self.days.read()


class LapseAlertStream(OrderStream):
    """Tracks purchase gaps longer than the recency limit, correcting them as late orders arrive.

    Purchase days are merged as sets, so duplicates are handled without streaming state.
    """

    name = "live_lapse_alerts"
    shared_stages = ("windows",)

    def __init__(self, plan: ScoringPlan, warehouse: Warehouse):
        super().__init__(plan, warehouse)
        self.days = self.keyed_table(
            "live_purchase_days", PURCHASE_DAYS_SCHEMA, "customer_id"
        )
        self.alerts = self.keyed_table(self.name, LAPSE_ALERTS_SCHEMA, "customer_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.from_lookback_on(stream)

    def orders_in(self, batch: DataFrame) -> DataFrame:
        return batch

    def add(self, orders: DataFrame, batch_id: int) -> None:
        buyers = materialize(
            self.lookups.credit(orders)
            .filter("recency_limit is not null")
            .groupBy("customer_id", "segment", "recency_limit")
            .agg(collect_set(truncate_to_date("ordered_at")).alias("marks"))
        )
        self.days.merge(buyers, _merge_purchase_days, batch_id)
        lapses = find_lapses(self.days.rows_of(buyers), self.plan.as_of)
        self.alerts.merge(buyers, lambda _stored, _buyers: lapses, batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read()


def _aggregate_daily_volume(*dfs: DataFrame) -> DataFrame:
    count_aggs = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("n_orders", "n_buyers", "n_late")
    ]
    return (
        reduce(DataFrame.unionByName, dfs)
        .groupBy("segment", "order_day")
        .agg(*count_aggs, money_sum("volume").alias("volume"))
    )


def _merge_purchase_days(stored: DataFrame, new: DataFrame) -> DataFrame:
    stored_days = stored.select("customer_id", col("marks").alias("known"))
    merged_days = sort_array(array_union("marks", coalesce("known", "marks")))
    return new.join(stored_days, "customer_id", "left").withColumn("marks", merged_days)
