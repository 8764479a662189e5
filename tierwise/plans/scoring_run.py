"""The scoring job: from the extracts to published facts, thresholds and a dated snapshot."""

import logging
from collections.abc import Callable, Iterator
from datetime import date
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.operators import summaries
from tierwise.operators.dated import cross_join_dates
from tierwise.operators.segments import filter_entries_without_customer
from tierwise.plans.scoring import LedgerPlan, ScoringPlan
from tierwise.plans.settings import build_effective_settings, get_settings_table
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.session import run_concurrently
from tierwise.sources.extracts import Extracts
from tierwise.sources.scratch import scratch_scope
from tierwise.sources.tables import DatedTable
from tierwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SOURCES = (
    "sales_orders",
    "contacts",
    "customer_segments",
    "segment_policy",
    "currencies",
    "fx_rates",
    "reps",
    "employees",
    "staff_contracts",
)


def run_scoring(
    extracts: Extracts,
    warehouse: Warehouse,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
    policy: DataFrame | None = None,
) -> DataFrame:
    """Score one date, publish its tables and summaries, and return the rows of each stage.

    Every write replaces what an earlier run of the same date wrote, so a run that stopped
    anywhere is finished by running it again.

    Args:
        policy: A segment policy to use in place of that in the extracts.
    """
    if policy is not None:
        extracts = extracts.replacing(segment_policy=policy)
    with scratch_scope():
        return ScoringRun(LedgerPlan(extracts, as_of, rules), warehouse).complete()


class ScoringRun:
    """The steps of the scoring job."""

    def __init__(self, plan: ScoringPlan, warehouse: Warehouse):
        self.plan = plan
        self.warehouse = warehouse
        self._has_read_sources = False

    def complete(self) -> DataFrame:
        """Do the whole job, and return the rows of each stage."""
        self._read_sources()
        run_concurrently(self.warehouse.spark, self.publish, lambda: self._profile)
        return run_concurrently(
            self.warehouse.spark, self.write_row_counts, self.write_summaries
        )[0]

    def publish(self) -> None:
        """Write all four core tables."""
        for table in self.table_writes():
            log.info("published %s for %s", table, self.plan.as_of)

    def table_writes(self) -> Iterator[str]:
        """Write the tables one by one, yielding each name once it is published.

        Every source is read first, so an unreadable one fails the run before anything is
        published. The cut points are searched for while the facts are written. The snapshot comes
        last, so a date shows there only when its facts and thresholds are in place.
        """
        plan, warehouse = self.plan, self.warehouse
        self._read_sources()
        warehouse.create()

        write_facts = partial(warehouse.order_facts.replace, plan.order_facts)
        run_concurrently(warehouse.spark, write_facts, lambda: plan.snapshot)
        yield "order_facts"
        publish_segments(plan, warehouse)
        yield "segments"
        warehouse.thresholds.replace_dates(plan.cut_points.thresholds(), plan.dates)
        yield "rep_thresholds"
        warehouse.snapshots.replace_dates(plan.snapshot, plan.dates)
        yield "rfm_snapshots"

    def write_summaries(self) -> None:
        """Store a published run's settings, profiles, tier summaries and rep coverage."""
        plan = self.plan
        settings = get_settings_table(self.warehouse)
        published = self.warehouse.snapshots.read_partitions(plan.dates)

        def store(
            summary: Callable[[DataFrame], DataFrame], customers: DataFrame
        ) -> None:
            self._store_summary(summary.__name__, summary(customers))

        run_concurrently(
            self.warehouse.spark,
            lambda: settings.replace_dates(build_effective_settings(plan), plan.dates),
            lambda: self._store_summary("segment_profile", self._profile),
            partial(store, summaries.segment_summary, plan.scored),
            partial(store, summaries.segment_tier_shares, published),
            partial(store, summaries.global_summary, published),
            partial(store, summaries.rep_coverage, plan.stored_listing),
        )

    def write_row_counts(self) -> DataFrame:
        """Store and return the rows at each stage of the run; those of tables are read back."""
        plan, warehouse = self.plan, self.warehouse
        segmented = plan.stored_listing.filter("segment is not null")
        counters = {
            "segments": warehouse.segments.read().count,
            "active_reps": plan.active_reps.rows.count,
            "raw_orders": plan.count_sales,
            "segmented_orders": lambda: segmented.agg(F.sum("order_rows")).first()[0]
            or 0,
            "rfm_snapshots": warehouse.snapshots.read_partitions(plan.dates).count,
            "order_facts": warehouse.order_facts.read().count,
            "rep_thresholds": warehouse.thresholds.read_partitions(plan.dates).count,
        }
        counts = run_concurrently(warehouse.spark, *counters.values())
        stages = warehouse.spark.createDataFrame(
            pa.table({"stage": [*counters], "n_rows": counts})
        )
        return self._store_summary("row_counts", stages.coalesce(1))

    def _read_sources(self) -> None:
        if not self._has_read_sources:
            self.plan.extracts.check(*SOURCES)
            self.plan.prepare("stored_customers", "active_reps")
            self._has_read_sources = True

    @cached_property
    def _profile(self) -> DataFrame:
        return summaries.segment_profile(self.plan.stored_customers)

    def _store_summary(self, name: str, rows: DataFrame) -> DataFrame:
        dates = [self.plan.as_of]
        path = self.warehouse.path(f"run_summaries/{name}")
        dated = cross_join_dates(rows, dates)
        table = DatedTable(self.warehouse.spark, path, dated.schema)
        table.replace_dates(dated, dates)
        return table.read_partitions(dates).drop("snapshot_date")


def publish_segments(plan: ScoringPlan, warehouse: Warehouse) -> None:
    """Store one current entry per customer, and quarantine the entries without a customer."""
    orphaned = filter_entries_without_customer(
        plan.extracts["customer_segments"], plan.as_of
    )
    run_concurrently(
        warehouse.spark,
        partial(warehouse.store, "quarantine/segment_entries", orphaned),
        partial(warehouse.segments.replace, plan.listed),
    )


def publish_scores(plan: ScoringPlan, warehouse: Warehouse) -> None:
    """Replace the plan's dates in the threshold table, and then in the snapshot table."""
    warehouse.thresholds.replace_dates(plan.cut_points.thresholds(), plan.dates)
    warehouse.snapshots.replace_dates(plan.snapshot, plan.dates)
