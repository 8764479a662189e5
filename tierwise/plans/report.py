"""Reporting jobs. They read only published scoring output and never modify tiers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial, reduce
from itertools import zip_longest
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, lower, md5, regexp_replace, translate
from pyspark.sql.types import StructType

from tierwise.functions.tiers import TIERS
from tierwise.operators import portfolio
from tierwise.operators.joins import SummaryTable
from tierwise.operators.summaries import count_by_tier
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.session import run_concurrently
from tierwise.sources.scratch import materialize, scratch_scope
from tierwise.sources.tables import overwrite
from tierwise.sources.warehouse import Warehouse

REPORT_METADATA_SCHEMA = """
    snapshot_date date, period_from date, period_to date, rep_name string, segments string,
    tiers string, title string"""
_RESPONSE_METRICS_SCHEMA = "n_customers bigint, n_buyers bigint, volume double"


class InvalidPeriodError(ValueError):
    """Raised when a period is 'outside' the order history or 'inverted', as given by ``status``."""

    def __init__(self, status: str, reason: str):
        super().__init__(f"the period {reason}")
        self.status = status


@dataclass(frozen=True)
class Selection:
    """The period and customer filters for a report.

    The period defaults to the last year with orders. A ``rep`` of ``None`` or an empty list
    disables the corresponding filter.
    """

    today: date
    period_from: date | None = None
    period_to: date | None = None
    rep: str | None = None
    segments: Sequence[str] = ()
    tiers: Sequence[str] = ()

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.tiers) - set(TIERS)):
            raise ValueError(f"unknown tiers {unknown}; choose from {', '.join(TIERS)}")

    @property
    def title(self) -> str:
        """The report title."""
        parts = [*([] if self.rep is None else [self.rep]), *self.segments]
        return " · ".join(parts) if parts else "All customers"


class ReportPlan:
    """The stages of one report, each built lazily and reused."""

    def __init__(self, warehouse: Warehouse, report_filter: Selection):
        self.warehouse = warehouse
        self.selection = report_filter
        self._history = warehouse.snapshots.dates()

    @cached_property
    def current(self) -> DataFrame:
        """The latest non-empty snapshot."""
        return self.warehouse.snapshots.read_partitions(self._history[-1:])

    @cached_property
    def movement(self) -> DataFrame:
        """The latest snapshot compared with the previous one in the full history."""
        previous = self.warehouse.snapshots.read_partitions(self._history[-2:-1])
        return portfolio.with_movement(self.current, previous)

    @cached_property
    def bounds(self) -> DataFrame:
        """One row with the available date range, default period and latest snapshot date."""
        facts = self.warehouse.order_facts
        quarters = facts.partitions()
        boundary_facts = facts.read_partitions(quarters[:1] + quarters[-1:])
        bounds = SummaryTable.of(
            portfolio.date_bounds(boundary_facts, self.selection.today)
        ).rows
        latest_snapshot_date = lit(max(self._history, default=None)).cast("date")
        return bounds.withColumn("snapshot_date", latest_snapshot_date)

    @cached_property
    def period(self) -> tuple[date, date]:
        """The requested or default start and end dates, clamped to the available date range.

        If the default start is after the requested end, the earliest order date is used instead.
        """
        report_filter = self.selection
        bounds = self.bounds.first()
        end_date = report_filter.period_to or bounds.period_to
        default_start = (
            bounds.period_from if bounds.period_from <= end_date else bounds.first_date
        )
        start_date = report_filter.period_from or default_start
        if end_date < bounds.first_date or start_date > bounds.last_date:
            available_range = f"{bounds.first_date} to {bounds.last_date}"
            raise InvalidPeriodError(
                "outside", f"lies outside the stored orders, {available_range}"
            )
        if start_date > end_date:
            raise InvalidPeriodError(
                "inverted", f"starts on {start_date}, after it ends"
            )
        return max(start_date, bounds.first_date), min(end_date, bounds.last_date)

    @cached_property
    def description(self) -> DataFrame:
        """One row of report metadata: snapshot date, period, filters and title."""
        report_filter = self.selection
        csv_filters = [
            ",".join(values) if values else None
            for values in (report_filter.segments, report_filter.tiers)
        ]
        values = [
            max(self._history, default=None),
            *self.period,
            report_filter.rep,
            *csv_filters,
            report_filter.title,
        ]
        return _create_single_row_df(
            self.warehouse.spark, REPORT_METADATA_SCHEMA, values
        )

    @cached_property
    def view(self) -> DataFrame:
        """The filtered customers with their tier movement and period metrics."""
        report_filter, bounds, (start_date, end_date) = (
            self.selection,
            self.bounds.first(),
            self.period,
        )
        metrics = portfolio.compute_period_metrics(
            self.warehouse.facts_between(start_date, end_date), start_date, end_date
        )
        customers = portfolio.filter_customers(
            self.movement,
            report_filter.rep,
            report_filter.segments,
            report_filter.tiers,
        )
        return portfolio.with_period_metrics(
            customers, metrics, (end_date - bounds.first_date).days
        )


def write_report(
    warehouse: Warehouse,
    report_filter: Selection,
    rules: Rules = DEFAULT_RULES,
    headings: Mapping[str, str] | None = None,
    folder: str = "report",
) -> DataFrame:
    """Write all report tables to a warehouse folder and return the headline KPIs.

    Nothing is written if the period is invalid.

    Args:
        headings: Column headers for the customer list, e.g. for localization.
    """
    with scratch_scope():
        plan = ReportPlan(warehouse, report_filter)
        view = materialize(plan.view)
        has_rep_filter = report_filter.rep is not None

        def build_customer_list() -> DataFrame:
            ranked = portfolio.rank_customers(view).sortWithinPartitions(
                "list_position"
            )
            return portfolio.format_for_display(
                ranked, rules.currency_symbol, not has_rep_filter, headings
            )

        def build_segment_tiers() -> DataFrame:
            # Without a rep filter, write an empty table to clear stale rows from an earlier report.
            counts = count_by_tier(view.filter(lit(has_rep_filter)), "segment")
            return counts.orderBy("segment", "tier_position")

        table_builders = {
            "headline": lambda: portfolio.compute_kpis(view, rules.currency_symbol),
            "description": lambda: plan.description,
            "date_bounds": lambda: plan.bounds,
            "filter_options": lambda: portfolio.filter_options(plan.current),
            "tier_counts": lambda: count_by_tier(view).orderBy("tier_position"),
            "movement_counts": lambda: portfolio.count_movements(view),
            "segment_tiers": build_segment_tiers,
            "customer_list": build_customer_list,
        }

        def write_table(name: str) -> DataFrame:
            return warehouse.store(f"{folder}/{name}", table_builders[name]())

        return run_concurrently(
            warehouse.spark, *[partial(write_table, name) for name in table_builders]
        )[0]


def process_report_requests(
    warehouse: Warehouse,
    today: date,
    requests: Mapping[int, Mapping[str, Any]],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write a report to ``reports/ID/`` for each request and return one response row per request.

    Successful responses are read back from the written report. Rejected requests have only a
    ``request_id`` and ``status``.

    Args:
        requests: ``Selection`` fields other than ``today``, keyed by request ID.
    """
    spark = warehouse.spark
    schema = f"request_id bigint, status string, {REPORT_METADATA_SCHEMA}, {_RESPONSE_METRICS_SCHEMA}"
    empty_df = _create_single_row_df(spark, schema, []).limit(0)

    def process_request(request_id: int) -> DataFrame:
        report_filter = Selection(today, **requests[request_id])
        folder = f"reports/{request_id}"
        try:
            kpis = write_report(warehouse, report_filter, rules, folder=folder)
        except InvalidPeriodError as error:
            return _create_single_row_df(spark, schema, [request_id, error.status])
        metadata_row = spark.read.parquet(
            warehouse.path(f"{folder}/description")
        ).first()
        metrics_row = kpis.select(*empty_df.columns[-3:]).first()
        return _create_single_row_df(
            spark, schema, [request_id, "stored", *metadata_row, *metrics_row]
        )

    responses = run_concurrently(
        spark, *[partial(process_request, request_id) for request_id in requests]
    )
    return reduce(DataFrame.union, responses, empty_df)


def export_rep_lists(warehouse: Warehouse, report_filter: Selection) -> DataFrame:
    """Overwrite ``rep_lists/`` with one partition per active rep and return the written rows.

    The partition value is a slug of the rep's name plus a hash of the exact name. This is valid
    on any file system and avoids collisions between names differing in case, spacing or accents.
    """
    unaccented = translate(lower("rep_name"), "áéíñóúü", "aeinouu")
    slug = regexp_replace(unaccented, "[^a-z0-9]+", "-").substr(1, 40)
    partition_value = concat_ws("_", slug, md5("rep_name"))
    path = warehouse.path("rep_lists")
    with scratch_scope():
        view = ReportPlan(warehouse, report_filter).view
        ranked_df = portfolio.rank_customers(view.filter("is_active_rep"), "rep_name")
        sorted_df = ranked_df.withColumn("rep", partition_value).sortWithinPartitions(
            "rep", "list_position"
        )
        overwrite(sorted_df, path, "rep")
    return warehouse.spark.read.schema(ranked_df.schema).parquet(path).drop("rep")


def _create_single_row_df(
    spark: SparkSession, schema: str, values: Sequence
) -> DataFrame:
    """Create a single-row DataFrame, padding missing trailing values with nulls."""
    field_values = zip_longest(StructType.fromDDL(schema), values)
    return spark.range(0, 1, numPartitions=1).select(
        *[
            lit(value).cast(field.dataType).alias(field.name)
            for field, value in field_values
        ]
    )
