"""Live scoring whose as-of date advances with the stream."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tierwise.functions.dates import truncate_to_date, is_on_or_before
from tierwise.operators.orders import is_sale
from tierwise.plans.scoring import ScoringPlan
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.sources.extracts import Extracts
from tierwise.sources.scratch import materialize
from tierwise.sources.warehouse import Warehouse
from tierwise.streaming.job import (
    BatchLog,
    Lookups,
    StreamJob,
    deduplicate_batch,
    append_new_id_rows,
)
from tierwise.streaming.totals import CUSTOMER_TOTALS_SCHEMA, RunningTotals

RECEIVED_SALES_SCHEMA = """
    order_id bigint, ordered_at timestamp_ntz, contact_id bigint, currency_id bigint, amount double,
    rep_id bigint, state string, company_id bigint, copies bigint, is_new boolean"""
PROGRESS_SCHEMA = "batch_id bigint, as_of date, n_orders_ahead bigint"
ROLLING_SCORES_SCHEMA = """
    customer_id bigint, snapshot_date date, rep_name string, segment string, recency_days bigint,
    frequency bigint, monetary double, r_score bigint, f_score bigint, m_score bigint,
    tier string"""


class DayRolloverStream(StreamJob):
    """Scores all customers as of the latest ``recorded_at`` date seen so far.

    Within a day, batches update the running totals incrementally. A new day shifts every window
    and may bring new rates and segment entries, so its first batch recomputes the totals from the
    stored sales. This also picks up future-dated orders whose date has been reached. ``progress``
    has one row per batch.
    """

    name = "rolling_scores"
    source = "sales_orders"

    def __init__(
        self, extracts: Extracts, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
    ):
        super().__init__(warehouse)
        self.extracts, self.rules = extracts, rules
        self.hold_to(str(rules))
        self.sales = BatchLog(
            self.spark, warehouse.path("rolling_sales"), RECEIVED_SALES_SCHEMA
        )
        self.progress = BatchLog(
            self.spark, warehouse.path("rolling_progress"), PROGRESS_SCHEMA
        )
        self.totals = self.keyed_table(
            "rolling_totals", CUSTOMER_TOTALS_SCHEMA, "customer_id"
        )
        self.scores = self.keyed_table(self.name, ROLLING_SCORES_SCHEMA, "customer_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        orders = stream.withColumn("recorded_on", truncate_to_date("recorded_at")).drop(
            "recorded_at"
        )
        return append_new_id_rows(
            orders, stream.filter(is_sale(self.rules)).select("order_id")
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        previous_as_of = self._as_of_before(batch_id)
        candidate_dates = [previous_as_of, batch.agg(F.max("recorded_on")).first()[0]]
        if not (as_of := max(filter(None, candidate_dates), default=None)):
            return
        sales = batch.filter(is_sale(self.rules) | col("new_id").isNotNull()).drop(
            "recorded_on"
        )
        deduplicated = deduplicate_batch(sales, "order_id")
        if as_of == previous_as_of:
            deduplicated = materialize(
                deduplicated
            )  # Read by both the log and the running totals.
        self.sales.append(deduplicated, batch_id)

        plan = ScoringPlan(self.extracts, as_of, self.rules)
        lookups = Lookups(plan, self.warehouse.path(f"lookups/{self.name}"))
        totals = RunningTotals(plan, lookups, self.totals)
        if as_of == previous_as_of:
            totals.add(plan.qualifying(deduplicated), batch_id)
            totals.publish_changed_scores(self.scores, batch_id)
        else:
            totals.start_over(plan.qualifying(self.sales.read()), batch_id)
            self.scores.replace(totals.scores(), batch_id)

        future_orders = self.sales.read().filter(
            col("is_new") & ~is_on_or_before("ordered_at", as_of)
        )
        progress_df = future_orders.agg(lit(batch_id), lit(as_of), count("*"))
        self.progress.append(
            progress_df.toDF("batch_id", "as_of", "n_orders_ahead"), batch_id
        )

    def read(self) -> DataFrame:
        return self.scores.read()

    def _as_of_before(self, batch_id: int) -> date | None:
        self.progress.recover()
        previous_batches = self.progress.read().filter(col("batch_id") < batch_id)
        return previous_batches.agg(F.max("as_of")).first()[0]
