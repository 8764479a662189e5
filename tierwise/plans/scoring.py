"""Scoring plans that transform source extracts into scored customers."""

from collections.abc import Iterable
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tierwise.functions.dates import (
    truncate_to_date,
    days_before,
    is_on_or_before,
    is_in_date_range,
)
from tierwise.operators import metrics, orders, reps, segments
from tierwise.operators.dated import cross_join_dates, estimate_partitions_for_dates
from tierwise.operators.joins import HotKeys, SummaryTable
from tierwise.operators.rates import SnapshotRates
from tierwise.operators.scores import COHORT_KEYS, METRICS, CutPoints
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.session import run_concurrently
from tierwise.sources.extracts import Extracts
from tierwise.sources.scratch import materialize

Dates = date | Iterable[date]
FACT_COLUMNS = ("order_id", "customer_id", "ordered_at", "amount", "segment")


class ScoringPlan:
    """The scoring stages for one or more as-of dates, each built lazily and reused.

    All dates share one scan and one shuffle of the orders. Stages with a ``snapshot_date``
    column cover every date; the others apply to ``as_of``, the latest date.

    Args:
        with_names: Whether scored customers include ``customer_name``, their widest column.
    """

    def __init__(
        self,
        extracts: Extracts,
        dates: Dates,
        rules: Rules = DEFAULT_RULES,
        with_names: bool = True,
    ):
        self.extracts = extracts
        self.dates = [dates] if isinstance(dates, date) else sorted(set(dates))
        if not self.dates:
            raise ValueError("a scoring plan needs at least one as-of date")
        self.as_of = self.dates[-1]
        self.rules = rules
        self._with_names = with_names

    def prepare(self, *stages: str) -> None:
        """Concurrently build independent stages that each trigger their own Spark jobs."""
        run_concurrently(
            self.extracts.spark, *[partial(getattr, self, stage) for stage in stages]
        )

    @cached_property
    def dated_tasks(self) -> int | None:
        """The partition count for expanding rows per date, or ``None`` to let Spark choose."""
        qualifying_orders = self.qualifying(since=self.earliest_start)
        return estimate_partitions_for_dates(
            self.dates, qualifying_orders, self.extracts["customer_segments"]
        )

    # Settings derived from the lookup tables

    @cached_property
    def windows(self) -> list[int]:
        """The distinct lookback windows in the segment policy, in days."""
        return segments.get_policy_windows(self.extracts["segment_policy"])

    @property
    def lookback_days(self) -> int:
        """The longest window, or -1 (an empty lookback) if there are no policies."""
        return max(self.windows, default=-1)

    @property
    def lookback_start(self) -> date:
        """The first day of the lookback window for ``as_of``."""
        return days_before(self.as_of, self.lookback_days)

    @property
    def earliest_start(self) -> date:
        """The first day of the lookback window for the earliest as-of date."""
        return days_before(self.dates[0], self.lookback_days)

    @cached_property
    def rates(self) -> SnapshotRates:
        """The exchange rates for each as-of date."""
        tables = self.extracts
        return SnapshotRates(
            tables["fx_rates"], tables["currencies"], self.dates, self.rules
        )

    @cached_property
    def active_reps(self) -> SummaryTable:
        """The names of currently employed reps."""
        staff_tables = [
            self.extracts[name] for name in ("staff_contracts", "employees", "reps")
        ]
        return SummaryTable.of(reps.active_reps(*staff_tables, self.rules))

    # Customer segments

    @cached_property
    def listed(self) -> DataFrame:
        """Each listed customer's current segment entry, with the segment's policy if any."""
        return self._listed_at([self.as_of]).drop("snapshot_date")

    @cached_property
    def segmented(self) -> DataFrame:
        """``customer_id`` and ``segment`` of customers with a segment, regardless of policy."""
        entries = segments.get_current_entries(
            self.extracts["customer_segments"], [self.as_of]
        )
        return entries.select("customer_id", "segment").filter("segment is not null")

    @cached_property
    def roster(self) -> DataFrame:
        """The customers to score per ``snapshot_date``: those whose segment has a policy."""
        eligible_customers = self._listed_at(self.dates).filter("has_policy")
        return eligible_customers.drop("customer_name", "n_entries", "has_policy")

    @cached_property
    def directory(self) -> DataFrame:
        """A lookup from contact to customer and segment, used to build the order facts."""
        return orders.build_contact_lookup(self.extracts["contacts"], self.segmented)

    # Orders

    def sales(
        self, orders_df: DataFrame | None = None, since: date | None = None
    ) -> DataFrame:
        """Return confirmed orders of in-scope companies from ``since``, if given, to ``as_of``.

        Args:
            orders_df: Batch or streaming order rows. Defaults to the ``sales_orders`` extract.
        """
        orders_df = self.extracts["sales_orders"] if orders_df is None else orders_df
        if since is None:
            in_date_range = is_on_or_before("ordered_at", self.as_of)
        else:
            in_date_range = is_in_date_range("ordered_at", since, self.as_of)
        is_sale = (
            orders.is_confirmed(self.rules)
            & orders.is_in_scope(self.rules)
            & in_date_range
        )
        return orders_df.filter(is_sale)

    def qualifying(
        self, orders_df: DataFrame | None = None, since: date | None = None
    ) -> DataFrame:
        """Return ``sales`` with a contact, by default within the lookback window for ``as_of``."""
        return self.sales(orders_df, since or self.lookback_start).filter(
            "contact_id is not null"
        )

    def count_sales(self) -> int:
        """Count the ``sales`` rows in the lookback window for ``as_of``."""
        return self.sales(since=self.lookback_start).count()

    def order_history(self) -> DataFrame:
        """Return all ``sales`` with a contact, with no lower date bound."""
        return self.sales().filter("contact_id is not null")

    @cached_property
    def busy_contacts(self) -> HotKeys:
        """Hot contact keys, such as a walk-in counter, whose orders would cause partition skew."""
        return orders.find_hot_contacts(self.sales(since=self.earliest_start))

    @cached_property
    def confirmed_orders(self) -> DataFrame:
        """The qualifying order rows with their ``customer_id``, including duplicates."""
        contacts = self.extracts["contacts"]
        return orders.with_customer_id(self.qualifying(), contacts, self.busy_contacts)

    def distinct_orders(self, since: date | None = None) -> DataFrame:
        """Return deduplicated orders in their source currency, with ``customer_id`` and ``copies``.

        ``copies`` is the number of times the amount is counted. Orders are co-located by contact,
        so partial aggregation reduces customer totals to about one row per contact before the
        next shuffle.

        Args:
            since: The earliest order date. Defaults to the lookback start for ``as_of``.
        """
        orders_df = self.qualifying(since=since).drop("state")
        contacts = self.extracts["contacts"]
        deduplicated_df = orders.deduplicate_and_attribute_orders(
            orders_df, contacts, self.busy_contacts, self.dated_tasks
        )
        return self._counting_copies(deduplicated_df)

    @cached_property
    def segmented_orders(self) -> DataFrame:
        """Deduplicated, unconverted orders of segmented customers, with customer and segment."""
        self.prepare("busy_contacts", "directory")
        orders_df = self.qualifying().drop("state")
        return self.busy_contacts.join_distinct(
            orders_df, "order_id", self.directory, "inner"
        )

    def convert(self, orders_df: DataFrame) -> DataFrame:
        """Convert ``amount`` to the reporting currency using the ``as_of`` exchange rates."""
        return self.rates.convert(cross_join_dates(orders_df, [self.as_of])).drop(
            "snapshot_date"
        )

    @cached_property
    def distinct_facts(self) -> DataFrame:
        """``segmented_orders`` in the reporting currency."""
        self.prepare("segmented_orders", "rates")
        return self.convert(self.segmented_orders)

    @cached_property
    def order_facts(self) -> DataFrame:
        """Converted orders of segmented customers, keeping duplicates if their amounts count."""
        self.prepare("busy_contacts", "directory", "rates")
        if self.rules.repeats_add_money:
            orders_df = self.busy_contacts.join(
                self.qualifying(), self.directory, "inner"
            )
        else:
            orders_df = self.segmented_orders
        return self.convert(orders_df).select(*FACT_COLUMNS)

    @cached_property
    def dated_orders(self) -> DataFrame:
        """Converted distinct orders, one row per ``snapshot_date`` whose lookback includes them."""
        self.prepare("busy_contacts", "rates")
        orders_df = self.distinct_orders(self.earliest_start)
        orders_df = orders_df.withColumn("sequence", metrics.order_sort_key())
        return self.rates.convert(
            metrics.look_back(orders_df, self.dates, self.lookback_days)
        )

    @cached_property
    def purchase_days(self) -> DataFrame:
        """The policy and order dates (``marks``) of each buyer whose segment has a policy."""
        contacts = self.extracts["contacts"]
        order_dates = orders.collect_order_periods(
            self.qualifying(), contacts, truncate_to_date("ordered_at")
        )
        return order_dates.join(self.listed.filter("has_policy"), "customer_id")

    # Customers

    @cached_property
    def customer_reps(self) -> DataFrame:
        """Every listed customer with its ``rep_name`` and ``rep_source``."""
        orders_by_customer = self.confirmed_orders.groupBy("customer_id")
        latest_orders = orders_by_customer.agg(
            *metrics.latest_order_aggs(metrics.order_sort_key())
        )
        return self.with_reps(self.listed, latest_orders)

    def with_reps(self, customers: DataFrame, latest_orders: DataFrame) -> DataFrame:
        """Assign each customer its own rep, falling back to the rep in ``latest_orders``."""
        customers_with_rep = reps.with_own_rep(customers, self.extracts["contacts"])
        return reps.assign_reps(
            customers_with_rep.join(latest_orders, "customer_id", "left"),
            self.extracts["reps"],
        )

    @cached_property
    def metrics(self) -> DataFrame:
        """The ``roster`` customers with recency, frequency and monetary value."""
        return self._with_metrics(self.roster)

    @cached_property
    def stored_metrics(self) -> DataFrame:
        """``metrics``, materialized for analyses that make multiple passes."""
        metrics_df = self.metrics.select(
            "customer_id", *COHORT_KEYS, "active", *METRICS
        )
        return materialize(metrics_df, tasks=self.dated_tasks)

    @cached_property
    def stored_listing(self) -> DataFrame:
        """Every listed customer with metrics and rep, materialized for multi-pass scoring."""
        return self._measured_entries.drop("n_entries")

    @cached_property
    def stored_customers(self) -> DataFrame:
        """The scoring input: ``stored_listing`` filtered to customers with a policy."""
        return self.stored_listing.filter("has_policy").drop("has_policy")

    @cached_property
    def cut_points(self) -> CutPoints:
        """The cut points that determine scores and tiers."""
        return CutPoints(self.stored_customers, [self.rules.spend_quantile])

    @cached_property
    def scored(self) -> DataFrame:
        """``stored_customers`` with scores, the three tier criteria and the tier."""
        return self.cut_points.score()

    @cached_property
    def snapshot(self) -> DataFrame:
        """``scored`` with ``is_active_rep``, which completes the snapshot table schema."""
        self.prepare("scored", "active_reps")
        return reps.flag_active_rep(self.scored, self.active_reps)

    @cached_property
    def _measured_entries(self) -> DataFrame:
        customers_with_rep = reps.with_own_rep(
            self._listed_at(self.dates), self.extracts["contacts"]
        )
        enriched_df = reps.assign_reps(
            self._with_metrics(customers_with_rep), self.extracts["reps"]
        )
        projected_df = (
            enriched_df if self._with_names else enriched_df.drop("customer_name")
        )
        return materialize(projected_df, tasks=self.dated_tasks)

    def _listed_at(self, dates: list[date]) -> DataFrame:
        num_partitions = self.dated_tasks if len(dates) > 1 else None
        entries = segments.get_current_entries(
            self.extracts["customer_segments"], dates, num_partitions
        )
        return segments.with_policy(entries, self.extracts["segment_policy"])

    def _counting_copies(self, deduplicated_df: DataFrame) -> DataFrame:
        return (
            deduplicated_df
            if self.rules.repeats_add_money
            else deduplicated_df.withColumn("copies", lit(1))
        )

    def _with_metrics(self, customers: DataFrame) -> DataFrame:
        keys = metrics.CUSTOMER_SNAPSHOT_KEYS
        customers = customers.select(
            *keys, *[c for c in customers.columns if c not in keys]
        )
        # Spark prunes a constant date from join keys but not from grouping keys, so including it
        # would cause a second shuffle.
        non_constant_keys = keys if len(self.dates) > 1 else ["customer_id"]
        return metrics.with_metrics(
            customers, self.dated_orders, self.windows, non_constant_keys
        )


class LedgerPlan(ScoringPlan):
    """A scoring plan for jobs that need both the order facts and the scores for one date.

    Orders are read, attributed and converted once into a materialized ledger that feeds both.
    The current segment list is likewise derived from the materialized customer listing.
    """

    def __init__(self, extracts: Extracts, as_of: date, rules: Rules = DEFAULT_RULES):
        super().__init__(extracts, [as_of], rules)

    @cached_property
    def ledger(self) -> DataFrame:
        """Deduplicated sales in the lookback, with ``copies`` and, if listed, ``customer_id``."""
        self.prepare("busy_contacts", "rates", "listed_contacts")
        sales_df = self.sales(since=self.lookback_start).drop("state")
        attributed_df = self.busy_contacts.join_distinct(
            sales_df, "order_id", self.listed_contacts, "left"
        )
        return materialize(
            self.convert(attributed_df).select(*FACT_COLUMNS, "rep_id", "copies")
        )

    @cached_property
    def listed_contacts(self) -> DataFrame:
        """A lookup from contact to customer and nullable segment, for all listed customers."""
        entries = segments.get_current_entries(
            self.extracts["customer_segments"], self.dates
        )
        listed_customers = entries.select("customer_id", "segment")
        return orders.build_contact_lookup(self.extracts["contacts"], listed_customers)

    @cached_property
    def listed(self) -> DataFrame:
        columns = self._listed_at(self.dates).columns
        return self._measured_entries.select(*columns).drop("snapshot_date")

    @cached_property
    def order_facts(self) -> DataFrame:
        segmented_orders = self._counting_copies(
            self.ledger.filter("segment is not null")
        )
        return self.busy_contacts.restore_copies(segmented_orders).select(*FACT_COLUMNS)

    @cached_property
    def dated_orders(self) -> DataFrame:
        orders_df = self._counting_copies(self.ledger.filter("customer_id is not null"))
        orders_df = orders_df.withColumn("sequence", metrics.order_sort_key())
        return metrics.look_back(orders_df, self.dates, self.lookback_days)

    def count_sales(self) -> int:
        return self.ledger.agg(F.sum("copies")).first()[0] or 0
