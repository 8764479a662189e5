"""RFM scoring and tier assignment.

Scores from 1 to 5 rank a customer among the active customers in its segment. The tier is
independent of the scores and reflects which of these criteria the customer meets:

* R: its last order is within the segment's recency limit.
* F: its frequency percentile is at or above the segment's cutoff.
* M: its spend is at or above the threshold of its portfolio (same segment and rep).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, when, zip_with

from tierwise.functions.tiers import SCORE_BIN_EDGES, assign_tier
from tierwise.operators import order_statistics as stats
from tierwise.operators.joins import SummaryTable
from tierwise.operators.ranking import (
    compute_low_cardinality_percentiles,
    with_percentile,
)

METRICS = ("recency_days", "frequency", "monetary")
COHORT_KEYS = ("snapshot_date", "segment")
_PORTFOLIO_SPEND = "portfolio_spend"


class CutPoints:
    """The thresholds that determine each customer's scores and tier.

    They are computed in a single order statistics search and broadcast to the customer rows, so
    customers are never sorted or shuffled by segment.

    Args:
        customers: Materialized rows with the metrics, ``active`` and the segment's policy.
        spend_quantiles: The configured quantile, followed by any alternatives to evaluate.
        extra_frequency_cutoffs: Cutoffs to evaluate in addition to each segment's own.
        cohort: The grouping columns within which customers are compared.
        portfolio: The column that subdivides a cohort for the spend threshold.
    """

    def __init__(
        self,
        customers: DataFrame,
        spend_quantiles: Sequence[float],
        extra_frequency_cutoffs: Sequence[float] = (),
        cohort: Sequence[str] = COHORT_KEYS,
        portfolio: str = "rep_name",
    ):
        self._customers = customers
        self._spend_quantiles = list(spend_quantiles)
        self._other_frequency_cuts = list(extra_frequency_cutoffs)
        self._cohort = list(cohort)
        self._portfolio = [*cohort, portfolio]

        order_stats = self._search()
        self._per_cohort = order_stats.reshape(self._cohort_bounds)
        self._per_portfolio = order_stats.reshape(
            lambda df: df.filter(_is_portfolio_spend())
        )

    def thresholds(self) -> DataFrame:
        """Return each portfolio's spend threshold, active customer count and count at or above."""
        return self._per_portfolio.rows.select(
            *self._portfolio,
            stats.interpolated_quantile(0, self._spend_quantiles[0]).alias("threshold"),
            col("n").alias("n_active"),
            (col("n") - stats.quantile_upper_neighbour(0)["below"]).alias(
                "n_at_or_above"
            ),
        )

    def score(self, **extra_cols: Column) -> DataFrame:
        """Return the customers with their scores, the three RFM flags and ``tier``.

        Args:
            extra_cols: Additional columns, built from ``is_frequent`` and ``is_high_spend``.
        """
        min_spends = [
            stats.quantile_upper_neighbour(i)["value"]
            for i in range(len(self._spend_quantiles))
        ]
        spend_bounds = self._per_portfolio.reshape(
            lambda df: df.select(
                *self._portfolio, array(*min_spends).alias("high_spend_from")
            )
        )
        joined_df = self._per_cohort.attach_to(self._customers, self._cohort, "left")
        joined_df = spend_bounds.attach_to(joined_df, self._portfolio, "left")

        def score_metric(metric: str) -> Column:
            quintile = stats.quintile_score(
                metric, f"{metric}_bounds", metric != "recency_days"
            )
            return when(is_ranked(), quintile).otherwise(1)

        new_cols = {
            **dict(zip(("r_score", "f_score", "m_score"), map(score_metric, METRICS))),
            "is_recent": is_recent("recency_limit"),
            "is_frequent": self.is_frequent(),
            "is_high_spend": self.is_high_spend(self._spend_quantiles[0]),
            **extra_cols,
        }
        tier = assign_tier(
            *map(col, ("active", "is_recent", "is_frequent", "is_high_spend"))
        )
        return joined_df.withColumns(new_cols).select(
            *self._customers.columns, *new_cols, tier.alias("tier")
        )

    def is_frequent(self, cutoff: float | None = None) -> Column:
        """Return the F flag for the segment's own cutoff or one of ``extra_frequency_cutoffs``."""
        index = [None, *self._other_frequency_cuts].index(cutoff)
        return F.expr(f"active and frequency >= frequent_from[{index}]")

    def is_high_spend(self, quantile: float) -> Column:
        """Return the M flag for one of ``spend_quantiles``."""
        index = self._spend_quantiles.index(quantile)
        return F.expr(f"active and monetary >= high_spend_from[{index}]")

    def _frequency_cuts(self) -> list[Column]:
        return [col("frequency_cut"), *map(lit, self._other_frequency_cuts)]

    def _search(self) -> SummaryTable:
        """Find each metric's pivots per cohort and the spend quantile neighbours per portfolio."""
        is_spend = _is_portfolio_spend()
        portfolio_col = self._portfolio[-1]
        measures = [col(name).cast("double") for name in METRICS]
        measures.append(col("monetary").alias(_PORTFOLIO_SPEND))
        group_cols = [*self._portfolio, "frequency_cut"]
        unpivoted_df = (
            self._customers.filter("active")
            .unpivot(group_cols, measures, "measure", "value")
            .withColumn(portfolio_col, when(is_spend, col(portfolio_col)))
        )
        ranks = when(is_spend, stats.quantile_ranks(self._spend_quantiles)).otherwise(
            stats.pivot_ranks([*SCORE_BIN_EDGES, *self._frequency_cuts()])
        )
        return stats.find_values_at_ranks(
            unpivoted_df, [*group_cols, "measure"], "value", ranks
        )

    def _cohort_bounds(self, order_stats_df: DataFrame) -> DataFrame:
        def min_passing_frequency(pivot: Column, cutoff: Column) -> Column:
            has_multiple_customers = col("n") > 1
            return stats.min_passing_value(
                pivot, lambda p: when(has_multiple_customers, p).otherwise(0) >= cutoff
            )

        def max_for_metric(metric: str, column: str) -> Column:
            return F.expr(f"max({column}) filter (where measure = '{metric}')")

        cutoffs = self._frequency_cuts()
        cutoff_pivots = F.slice("picks", len(SCORE_BIN_EDGES) + 1, len(cutoffs))
        bound_cols = {
            "bounds": stats.quintile_bounds(col("measure") != "recency_days"),
            "passing": zip_with(cutoff_pivots, array(*cutoffs), min_passing_frequency),
        }
        return (
            order_stats_df.filter(~_is_portfolio_spend())
            .withColumns(bound_cols)
            .groupBy(*self._cohort, col("n").alias("cohort_size"))
            .agg(
                *[
                    max_for_metric(metric, "bounds").alias(f"{metric}_bounds")
                    for metric in METRICS
                ],
                max_for_metric("frequency", "passing").alias("frequent_from"),
            )
        )


def is_ranked() -> Column:
    """Return whether the customer is one of several active in its cohort; others get percentile 0."""
    return col("active") & (col("cohort_size") > 1)


def is_recent(limit_col: str) -> Column:
    """Return the R flag, using the recency limit in ``limit_col``."""
    return col("active") & (col("recency_days") <= col(limit_col))


def with_metric_percentiles(
    customers: DataFrame, cohort: Sequence[str] = COHORT_KEYS
) -> DataFrame:
    """Add the exact percentiles underlying the scores: ``r_pct``, ``f_pct`` and ``m_pct``.

    ``r_pct`` is one minus the recency percentile, so that higher is better for all three.
    Inactive customers and a cohort's only active customer get 0. ``customers`` should be
    materialized.
    """
    active_df = customers.filter("active")
    ranked_df = with_percentile(active_df, cohort, "monetary", "m_pct")
    for metric, output_col in (("recency_days", "r_pct"), ("frequency", "f_pct")):
        percentiles = compute_low_cardinality_percentiles(
            active_df, cohort, metric, output_col
        )
        ranked_df = percentiles.attach_to(ranked_df, [*cohort, metric])
    cohort_sizes = SummaryTable.of(
        active_df.groupBy(*cohort).agg(count("*").alias("cohort_size"))
    )
    all_customers = cohort_sizes.attach_to(ranked_df, cohort).unionByName(
        customers.filter("not active"), allowMissingColumns=True
    )
    percentile_cols = {
        "r_pct": 1 - col("r_pct"),
        "f_pct": col("f_pct"),
        "m_pct": col("m_pct"),
    }
    return all_customers.withColumns(
        {
            name: when(is_ranked(), expr).otherwise(0.0)
            for name, expr in percentile_cols.items()
        }
    ).drop("cohort_size")


def _is_portfolio_spend() -> Column:
    return col("measure") == _PORTFOLIO_SPEND
