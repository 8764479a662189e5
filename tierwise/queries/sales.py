"""Revenue and sales team queries."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.analytics import revenue, sales_team
from tierwise.functions.dates import month_start, year_before
from tierwise.operators.reps import flag_active_rep
from tierwise.queries.common import DEFAULT_CONFIG, Setup

CALLS_PER_REP = 20
DAYS_TO_NEXT_SNAPSHOT = 15
TREND_MONTHS = 23


def overdue_call_list(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """List each active rep's twenty most valuable customers that are past the recency limit."""
    snapshot = config.plan(spark, sf_dir, with_names=True).snapshot
    return sales_team.build_overdue_call_list(snapshot, CALLS_PER_REP)


def recency_watch_list(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """List customers due to pass the recency limit by the next snapshot, so reps can call first."""
    scored = config.plan(spark, sf_dir, with_names=True).scored
    return sales_team.find_expiring_recency(scored, DAYS_TO_NEXT_SNAPSHOT)


def orphan_reassignment(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Reassign customers that have no active rep, balancing portfolio sizes."""
    plan = config.plan(spark, sf_dir)
    customers = flag_active_rep(
        plan.customer_reps.filter("has_policy"), plan.active_reps
    )
    return sales_team.reassign_orphans(customers)


def owner_seller_volume(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate volume by account owner and selling rep."""
    return sales_team.owner_seller_volume(config.plan(spark, sf_dir))


def rep_monthly_trend(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Compute monthly buyers, orders and volume for each rep's current portfolio."""
    first_month = month_start(config.as_of, 1 - TREND_MONTHS)
    return sales_team.compute_monthly_trend(config.plan(spark, sf_dir), first_month)


def revenue_concentration(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Rank each segment's customers by spend and assign ABC classes."""
    return revenue.compute_revenue_concentration(config.plan(spark, sf_dir).metrics)


def period_volume_bridge(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Split the year-over-year change in six-month volume by gained, lost and retained customers."""
    facts = config.plan(spark, sf_dir).order_facts
    period = config.half_year_start, config.as_of
    return revenue.compute_volume_bridge(facts, tuple(map(year_before, period)), period)


def account_group_metrics(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Compute recency, frequency and spend per corporate group."""
    return revenue.compute_corporate_group_metrics(config.plan(spark, sf_dir))
