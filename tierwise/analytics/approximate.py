"""Approximate metrics from fixed-size, mergeable sketches with documented error bounds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    size,
    transform,
    when,
)

from tierwise.functions.dates import truncate_to_date
from tierwise.functions.tiers import percentile_to_score
from tierwise.operators.joins import SummaryTable
from tierwise.operators.orders import with_customer_id
from tierwise.operators.scores import METRICS, is_ranked
from tierwise.operators.summaries import PROFILE_QUANTILES

QUANTILE_ACCURACY = (
    2_000  # Approximate quantiles have a relative rank error of at most 1/2000.
)
GRID_SEARCH_STEPS = 7
GRID_POINTS = 2**GRID_SEARCH_STEPS - 1
BUYER_SKETCH_BITS = 14  # 2**14 registers: at most 16 KB, and a standard error of 0.8%.


def compute_approx_scores(customers: DataFrame) -> DataFrame:
    """Compute approximate percentiles (within 0.005) and scores for stored customer rows.

    Each metric is summarised by 127 evenly spaced quantiles per segment. A value's mean rank is
    the midpoint of the fraction of values below it and the fraction at or below it, which also
    holds for heavily tied values.
    """
    midpoints = [(point + 0.5) / GRID_POINTS for point in range(GRID_POINTS)]
    grids = (
        customers.filter("active")
        .groupBy("segment")
        .agg(
            count("*").alias("cohort_size"),
            *[
                _approx_quantiles(metric, midpoints).alias(f"{metric}_grid")
                for metric in METRICS
            ],
        )
    )
    grids = grids.withColumns(
        {f"{m}_ties": _count_grid_ties(f"{m}_grid") for m in METRICS}
    )
    df = SummaryTable.of(grids).attach_to(customers, ["segment"], "left")

    # Count the grid points below each value with a binary search, unrolled into projections.
    df = df.withColumns({f"{m}_below": lit(0) for m in METRICS})
    for exponent in reversed(range(GRID_SEARCH_STEPS)):
        df = df.withColumns(
            {f"{m}_below": _binary_search_step(m, 2**exponent) for m in METRICS}
        )

    def percentile_rank(m: str) -> Column:
        ties = expr(f"if(get({m}_grid, {m}_below) = {m}, get({m}_ties, {m}_below), 0)")
        rank_fraction = (col(f"{m}_below") + ties * 0.5) / GRID_POINTS
        return least(rank_fraction + 0.5 / col("cohort_size"), lit(1.0))

    percentiles = {
        "r": 1 - percentile_rank("recency_days"),
        "f": percentile_rank("frequency"),
        "m": percentile_rank("monetary"),
    }
    return df.select(
        "customer_id",
        "segment",
        *[
            when(is_ranked(), pct).otherwise(0.0).alias(f"{x}_pct")
            for x, pct in percentiles.items()
        ],
    ).withColumns(
        {f"{x}_score": percentile_to_score(col(f"{x}_pct")) for x in percentiles}
    )


def compute_approx_thresholds(customers: DataFrame, quantile: float) -> DataFrame:
    """Approximate spend thresholds per rep and segment from stored rows, with exact counts."""
    group_keys = ["rep_name", "segment"]
    active_customers = customers.filter("active")
    thresholds = active_customers.groupBy(*group_keys).agg(
        _approx_quantiles("monetary", quantile).alias("threshold")
    )
    return (
        SummaryTable.of(thresholds)
        .attach_to(active_customers, group_keys)
        .groupBy(*group_keys, "threshold")
        .agg(
            count("*").alias("n_active"),
            count_if(col("monetary") >= col("threshold")).alias("n_at_or_above"),
        )
    )


def compute_approx_profile(customers: DataFrame) -> DataFrame:
    """Compute approximate metric quantiles for each segment's active customers in one pass."""
    quantiles = list(PROFILE_QUANTILES.values())
    return (
        customers.filter("active")
        .groupBy("segment")
        .agg(
            count("*").alias("n_active"),
            *[_approx_quantiles(metric, quantiles).alias(metric) for metric in METRICS],
        )
        .withColumn("stat", lit(list(PROFILE_QUANTILES)))
        .select("segment", "n_active", inline(arrays_zip("stat", *METRICS)))
        .select("segment", "stat", "n_active", *METRICS)
    )


def daily_buyer_sketches(distinct_facts: DataFrame) -> DataFrame:
    """Return the exact order count and a HyperLogLog sketch of buyers per segment and day."""
    return distinct_facts.groupBy(
        "segment", truncate_to_date("ordered_at").alias("order_day")
    ).agg(
        count("*").alias("n_orders"),
        hll_sketch_agg("customer_id", BUYER_SKETCH_BITS).alias("buyers"),
    )


def estimate_buyers_per_period(
    sketches: DataFrame, periods: Sequence[tuple[date, date]]
) -> DataFrame:
    """Merge daily sketches into order counts and distinct buyer estimates per segment and period."""
    start_dates, end_dates = (lit(list(days)) for days in zip(*periods))
    bounds = arrays_zip(start_dates.alias("period_from"), end_dates.alias("period_to"))
    return (
        sketches.select("*", inline(bounds))
        .filter("order_day between period_from and period_to")
        .groupBy("segment", "period_from", "period_to")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("n_buyers"),
        )
    )


def find_dominant_accounts(
    orders: DataFrame, contacts: DataFrame, min_share: float
) -> DataFrame:
    """Return the customers that account for at least ``min_share`` of a company's order rows.

    Orders are pre-aggregated per contact before the roll-up to customers. A frequent-items sketch
    would need every row rolled up first, so exact counts are cheaper here.
    """
    company_totals = SummaryTable.of(
        orders.groupBy("company_id").agg(count("*").alias("company_rows"))
    )
    account_counts = (
        with_customer_id(orders.groupBy("company_id", "contact_id").count(), contacts)
        .groupBy("company_id", "customer_id")
        .agg(F.sum("count").alias("n_rows"))
    )
    is_dominant = col("n_rows") / col("company_rows") >= min_share
    return company_totals.attach_to(account_counts, ["company_id"]).filter(is_dominant)


def _approx_quantiles(metric: str, quantiles: float | list[float]) -> Column:
    return percentile_approx(col(metric).cast("double"), quantiles, QUANTILE_ACCURACY)


def _count_grid_ties(grid_col: str) -> Column:
    """For each grid point, count the points in the grid with the same value."""
    return transform(
        grid_col, lambda point: size(F.filter(grid_col, lambda other: other == point))
    )


def _binary_search_step(metric: str, step: int) -> Column:
    """Advance the search index by ``step`` grid points if the last of them is below the value."""
    probe_expr = f"get({metric}_grid, {metric}_below + {step - 1})"
    return expr(f"{metric}_below + if({probe_expr} < {metric}, {step}, 0)")
