"""Running recency, frequency and spend per customer, and the scores derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tierwise.functions.dates import elapsed_days
from tierwise.functions.money import money_sum
from tierwise.operators import metrics
from tierwise.operators.reps import assign_reps
from tierwise.operators.scores import CutPoints
from tierwise.plans.scoring import ScoringPlan
from tierwise.sources.keyed import MergeOnReadTable
from tierwise.sources.scratch import materialize
from tierwise.streaming.job import Lookups

CUSTOMER_TOTALS_SCHEMA = """
    customer_id bigint, segment string, last_order_at timestamp_ntz, recency_days bigint,
    frequency bigint, monetary double, last_order_id bigint, last_rep_id bigint"""


class RunningTotals:
    """Maintains a ``CUSTOMER_TOTALS_SCHEMA`` table for a plan's as-of date.

    Expects materialized, qualifying orders with ``copies`` and ``is_new`` columns.
    """

    def __init__(self, plan: ScoringPlan, lookups: Lookups, table: MergeOnReadTable):
        self.plan = plan
        self.lookups = lookups
        self.table = table

    def add(self, orders: DataFrame, batch_id: int) -> None:
        """Merge a batch's orders into the customer totals."""
        self.table.merge(materialize(self._totals_of(orders)), self._add_up, batch_id)

    def start_over(self, orders: DataFrame, batch_id: int) -> None:
        """Overwrite the table with totals recomputed from ``orders``."""
        self.table.replace(self._totals_of(orders), batch_id)

    def scores(self) -> DataFrame:
        """Return the rep, metrics, scores and tier of every customer in the roster."""
        totals = self.table.read().drop("segment", "recency_days")
        roster_totals = self.lookups.roster.join(totals, "customer_id", "left")
        customer_metrics = metrics.with_recency(
            roster_totals.fillna(0, ["frequency", "monetary"])
        )
        customers = materialize(
            assign_reps(customer_metrics, self.plan.extracts["reps"])
        )
        return CutPoints(customers, [self.plan.rules.spend_quantile]).score()

    def publish_changed_scores(self, target: MergeOnReadTable, batch_id: int) -> None:
        """Rescore all customers, as one order can shift the cut points, and upsert changed rows."""
        if not target.has_merged(batch_id):
            changed = target.conform(self.scores()).exceptAll(target.read())
            target.upsert(materialize(changed), batch_id)

    def _totals_of(self, orders: DataFrame) -> DataFrame:
        plan = self.plan
        is_new = col("is_new").cast("long")
        if not plan.rules.repeats_add_money:
            orders = orders.withColumn("copies", is_new)
        eligible_orders = self.lookups.credit(orders).filter("window_days is not null")
        totals = (
            plan.rates.convert(
                metrics.look_back(eligible_orders, [plan.as_of], plan.lookback_days)
            )
            .groupBy("customer_id", "segment", "window_days")
            .agg(
                *metrics.latest_order_aggs(metrics.order_sort_key()),
                *metrics.window_total_aggs(plan.windows, is_new),
            )
        )
        return self.table.conform(
            self._with_recency(metrics.select_window_totals(totals, plan.windows))
        )

    def _add_up(self, stored: DataFrame, deltas: DataFrame) -> DataFrame:
        return self._with_recency(
            stored.unionByName(deltas)
            .groupBy("customer_id", "segment")
            .agg(
                *metrics.merge_latest_order_aggs(),
                F.sum("frequency").alias("frequency"),
                money_sum("monetary").alias("monetary"),
            )
        )

    def _with_recency(self, totals: DataFrame) -> DataFrame:
        return totals.withColumn(
            "recency_days", elapsed_days("last_order_at", self.plan.as_of)
        )
