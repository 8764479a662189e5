"""Reporting queries over a warehouse that holds the last three scoring runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.dates import is_in_date_range, year_before
from tierwise.operators import portfolio
from tierwise.operators.reps import UNASSIGNED
from tierwise.operators.summaries import count_by_tier
from tierwise.plans.report import (
    ReportPlan,
    Selection,
    export_rep_lists,
    process_report_requests,
    write_report,
)
from tierwise.plans.scoring import ScoringPlan
from tierwise.queries.common import DEFAULT_CONFIG, Setup
from tierwise.session import run_concurrently

NUM_RUNS = 3
MAIN_SEGMENTS = ("wholesale", "projects", "trades")
WORK_LIST_SEGMENTS = ("wholesale", "trades")
WORK_LIST_TIERS = ("RFM", "RF", "RM", "FM", "R")
SHORT_HEADINGS = {
    "customer_name": "customer",
    "tier_prev": "previous_tier",
    "period_recency": "recency_days",
    "period_orders": "orders",
    "volume_text": "volume",
}
_CUSTOMER_COLUMNS = ("customer_name", "rep_name", "is_active_rep", "segment", "tier")


def tier_movement(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Classify customers as up, down, unchanged or new between the two latest stored snapshots."""
    return _build_default_report(
        spark, sf_dir, config, with_facts=False
    ).movement.select(
        "customer_id",
        "snapshot_date",
        *_CUSTOMER_COLUMNS,
        "tier_rank",
        "tier_prev",
        "movement"
    )


def report_date_bounds(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Return a report's available date range, its default period and the last scoring date."""
    return _build_default_report(spark, sf_dir, config, runs=1).bounds


def period_metrics(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Compute volume, orders and recency per buyer for the quarter before last, without rescoring."""
    extracts = config.extracts(spark, sf_dir)
    period = (config.half_year_start, config.trial_date)
    orders = extracts["sales_orders"].filter(is_in_date_range("ordered_at", *period))
    plan = ScoringPlan(
        extracts.replacing(sales_orders=orders), config.as_of, config.rules
    )
    return portfolio.compute_period_metrics(plan.order_facts, *period)


def portfolio_view(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Return each current customer's tier, movement and metrics for the report period."""
    period_columns = ("period_recency", "period_orders", "period_volume")
    view = _build_default_report(spark, sf_dir, config).view
    return view.select(
        "customer_id", *_CUSTOMER_COLUMNS, "tier_prev", "movement", *period_columns
    )


def filtered_portfolio(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Filter the largest active rep portfolio to the work list segments and tiers, and rank it."""
    default_report = _build_default_report(spark, sf_dir, config)
    rep = portfolio.find_rep_with_most_customers(default_report.current)
    report_filter = Selection(
        config.as_of, rep=rep, segments=WORK_LIST_SEGMENTS, tiers=WORK_LIST_TIERS
    )
    view = ReportPlan(default_report.warehouse, report_filter).view.filter(
        "is_active_rep"
    )
    return portfolio.rank_customers(view).drop("rep_name")


def portfolio_listing(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """All customers for display: best tier and largest volume first, with money as text."""
    view = _build_default_report(spark, sf_dir, config).view
    return portfolio.format_for_display(
        portfolio.rank_customers(view), config.rules.currency_symbol
    )


def portfolio_report(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Run the full reporting job with the default filter and return its KPIs."""
    default_report = _build_default_report(spark, sf_dir, config)
    return write_report(
        default_report.warehouse, default_report.selection, config.rules
    )


def rep_report(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Write the largest portfolio's report for the quarter before last and return its customers."""
    default_report = _build_default_report(spark, sf_dir, config)
    rep = portfolio.find_rep_with_most_customers(default_report.current)
    bounds = default_report.bounds.first()
    period = min(config.half_year_start, bounds.last_date), max(
        config.trial_date, bounds.first_date
    )
    report_filter = Selection(config.as_of, *period, UNASSIGNED if rep is None else rep)
    write_report(default_report.warehouse, report_filter, config.rules, SHORT_HEADINGS)
    return spark.read.parquet(default_report.warehouse.path("report/customer_list"))


def report_requests(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Process six report requests whose periods are open-ended, too wide, inverted or too early."""
    default_report = _build_default_report(spark, sf_dir, config)
    year = config.as_of.year
    rep = portfolio.find_rep_with_most_customers(default_report.current)
    work_list_filters = {
        "rep": rep,
        "segments": WORK_LIST_SEGMENTS,
        "tiers": WORK_LIST_TIERS,
    }
    requests = {
        1: {},
        2: {"period_from": config.half_year_start, **work_list_filters},
        3: {"period_from": date(year - 4, 1, 1), "period_to": date(year + 6, 12, 31)},
        4: {"period_to": year_before(config.trial_date)},
        5: {"period_from": config.trial_date, "period_to": config.half_year_start},
        6: {"period_to": date(year - 5, 12, 31)},
    }
    return process_report_requests(
        default_report.warehouse, config.as_of, requests, config.rules
    )


def rep_portfolio_export(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Export each active rep's ranked customer list to its own directory and read them back."""
    rep_lists = export_rep_lists(
        _build_default_report(spark, sf_dir, config).warehouse, Selection(config.as_of)
    )
    leading_columns = ["customer_id", "rep_name"]
    return rep_lists.select(*leading_columns, *rep_lists.drop(*leading_columns).columns)


def filter_options(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """List the reps, segments and tiers that a report can be filtered by, in display order."""
    return portfolio.filter_options(config.plan(spark, sf_dir).snapshot)


def portfolio_tier_counts(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Count customers per tier in the main segments."""
    current_snapshot = _build_default_report(
        spark, sf_dir, config, runs=1, with_facts=False
    ).current
    return count_by_tier(
        portfolio.filter_customers(current_snapshot, segments=MAIN_SEGMENTS)
    )


def movement_counts(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Count the main segments' active customers by tier movement since the previous snapshot."""
    movements = _build_default_report(spark, sf_dir, config, with_facts=False).movement
    filtered_movements = portfolio.filter_customers(
        movements.filter("active"), segments=MAIN_SEGMENTS
    )
    return portfolio.count_movements(filtered_movements)


def rep_segment_tiers(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Count each active rep's customers by segment and tier."""
    active_rep_customers = config.plan(spark, sf_dir).snapshot.filter("is_active_rep")
    return count_by_tier(active_rep_customers, "rep_name", "segment")


def portfolio_kpis_by_filter(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Write and return the KPI cube over rep, segment and tier."""
    default_report = _build_default_report(spark, sf_dir, config)
    return default_report.warehouse.store(
        "report/headline_cube", portfolio.build_kpi_cube(default_report.view)
    )


def _build_default_report(
    spark: SparkSession,
    folder: str,
    config: Setup,
    runs: int = NUM_RUNS,
    with_facts: bool = True,
) -> ReportPlan:
    """Load recent snapshots and optional order facts into a new warehouse, and plan its report."""
    plan = config.plan(spark, folder, config.half_year[-runs:], with_names=True)
    warehouse = config.warehouse(spark)
    plan.prepare("busy_contacts", "rates")
    write_tasks = [lambda: warehouse.snapshots.replace_dates(plan.snapshot, plan.dates)]
    if with_facts:
        write_tasks.append(lambda: warehouse.order_facts.replace(plan.order_facts))
    run_concurrently(spark, *write_tasks)
    if runs < NUM_RUNS and not warehouse.snapshots.dates():
        # Reports use the latest non-empty snapshot, so fall back to the earlier runs.
        earlier_plan = config.plan(
            spark, folder, config.half_year[-NUM_RUNS:-runs], with_names=True
        )
        warehouse.snapshots.replace_dates(earlier_plan.snapshot, earlier_plan.dates)
    return ReportPlan(warehouse, Selection(config.as_of))
