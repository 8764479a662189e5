"""Queries for RFM metrics, scores and tiers, and the jobs that publish them."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tierwise.functions.money import money_sum
from tierwise.operators.dated import cross_join_dates
from tierwise.operators.ranking import with_quintiles
from tierwise.operators.scores import METRICS, with_metric_percentiles
from tierwise.plans.backfill import backfill, run_backfill_passes
from tierwise.plans.plain_orders import SegmentPolicy, score_plain_orders
from tierwise.plans.scoring import LedgerPlan
from tierwise.plans.scoring_run import ScoringRun, run_scoring
from tierwise.queries.common import DEFAULT_CONFIG, Setup
from tierwise.sources.scratch import materialize

# Plain (TPC-H style) orders dataset: last order date, statuses counted as sales, segment policies.
PLAIN_AS_OF = date(2001, 8, 1)
PLAIN_SALE_STATUSES = ("F", "O")
PLAIN_POLICIES = {
    "AUTOMOBILE": SegmentPolicy(window_days=180, recency_limit=31),
    "BUILDING": SegmentPolicy(window_days=720, recency_limit=181),
    "FURNITURE": SegmentPolicy(window_days=720, recency_limit=171),
    "HOUSEHOLD": SegmentPolicy(window_days=548, recency_limit=167),
    "MACHINERY": SegmentPolicy(window_days=720, recency_limit=106),
}


def customer_metrics(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each customer's recency, frequency and spend over its segment's window."""
    return config.plan(spark, sf_dir).metrics.select(
        "customer_id", "segment", "window_days", "active", "last_order_at", *METRICS
    )


def metric_percentiles(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each customer's exact percentiles among the active customers of its segment."""
    ranked = with_metric_percentiles(config.plan(spark, sf_dir).stored_metrics)
    return ranked.select("customer_id", "segment", "r_pct", "f_pct", "m_pct")


def order_value_quintiles(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Assign each order an amount quintile (1 to 5), within its segment and overall."""
    orders = config.plan(spark, sf_dir).distinct_facts.select(
        "order_id", "segment", "amount"
    )
    return with_quintiles(materialize(orders), "amount", ["segment"])


def rep_thresholds(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Write and return the spend threshold for the top 40% of active customers per rep and segment."""
    thresholds_table = config.warehouse(spark).thresholds
    thresholds_table.replace_dates(
        config.plan(spark, sf_dir).cut_points.thresholds(), [config.as_of]
    )
    return thresholds_table.read()


def rfm_snapshot(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Write and return the snapshot of every customer's scores and tier at the as-of date."""
    snapshots_table = config.warehouse(spark).snapshots
    snapshots_table.replace_dates(
        config.plan(spark, sf_dir, with_names=True).snapshot, [config.as_of]
    )
    return snapshots_table.read()


def scoring_run(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Run the full scoring job and return the row count at each stage."""
    extracts = config.extracts(spark, sf_dir)
    warehouse = config.warehouse(spark)
    return run_scoring(extracts, warehouse, config.as_of, config.rules)


def scoring_run_restart(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Interrupt a run after one table write, restart it, and return table row counts and totals."""
    extracts = config.extracts(spark, sf_dir)
    warehouse = config.warehouse(spark)
    run_scoring(extracts, warehouse, config.half_year[-2], config.rules)
    next(
        ScoringRun(
            LedgerPlan(extracts, config.as_of, config.rules), warehouse
        ).table_writes()
    )
    run_scoring(extracts, warehouse, config.as_of, config.rules)

    facts = cross_join_dates(warehouse.order_facts.read(), [config.as_of])
    threshold_sum = F.sum(col("threshold").cast("decimal(38,6)")).cast("double")
    tables = {
        "rfm_snapshots": (warehouse.snapshots.read(), money_sum("monetary")),
        "rep_thresholds": (warehouse.thresholds.read(), threshold_sum),
        "order_facts": (facts, money_sum("amount")),
    }
    table_summaries = [
        df.groupBy(
            lit(name).alias("table_name"), col("snapshot_date").alias("as_of")
        ).agg(count("*").alias("n_rows"), total_expr.alias("total"))
        for name, (df, total_expr) in tables.items()
    ]
    return reduce(DataFrame.unionByName, table_summaries)


def snapshot_backfill(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Backfill six months of semimonthly snapshots, stopping halfway and then resuming."""
    extracts = config.extracts(spark, sf_dir)
    warehouse = config.warehouse(spark)
    next(
        run_backfill_passes(
            extracts, warehouse, config.half_year, config.rules, dates_per_pass=6
        )
    )
    return backfill(extracts, warehouse, config.half_year, config.rules)


def plain_order_tiers(
    spark: SparkSession, sf_dir: str, config: Setup = Setup(PLAIN_AS_OF)
) -> DataFrame:
    """Compute scores and tiers directly from TPC-H style ``orders`` and ``customer`` tables."""
    extracts = config.extracts(spark, sf_dir)
    sales = extracts["orders"].filter(
        col("o_orderstatus").isin(list(PLAIN_SALE_STATUSES))
    )
    orders = sales.selectExpr(
        "o_custkey as customer_id",
        "o_orderdate as ordered_at",
        "o_totalprice as amount",
    )
    customers = extracts["customer"].selectExpr(
        "c_custkey as customer_id",
        "c_mktsegment as segment",
        "c_nationkey as territory",
    )
    return score_plain_orders(orders, customers, PLAIN_POLICIES, config.as_of).select(
        "customer_id", "segment", *METRICS, "r_score", "f_score", "m_score", "tier"
    )
