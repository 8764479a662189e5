"""Exact order statistics for groups of any size, without sorting or shuffling the input rows.

There are only a few, very large segments, so a window or ``percentile`` per segment would put
most of the table into one task. Instead, the first pass builds a coarse histogram to locate the
bucket containing each target rank. Later passes refine only those buckets until each holds a
single value. Only counts are shuffled, and two or three passes are enough in practice.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    expr,
    floor,
    greatest,
    isnan,
    least,
    lit,
    log1p,
    posexplode,
    signum,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tierwise.functions.tiers import SCORE_BIN_EDGES
from tierwise.operators.joins import SummaryTable
from tierwise.sources.folders import is_within_size_limit

CELLS_PER_E_FOLD = 16
CELLS_PER_SPLIT = 4096
# Buckets (in rows) and tables (in bytes) within these limits are counted directly by distinct value.
MAX_ROWS_BY_VALUE = 50_000
MAX_BYTES_BY_VALUE = 2 << 20

_OVER_HALF_ULP = math.nextafter(2**-53, 1)


def find_values_at_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str, ranks: Column
) -> SummaryTable:
    """Find the values at the given ranks in each group.

    Args:
        df: Scanned once per pass, so it should be materialized. Null and NaN values are ignored.
        ranks: An array of ascending ranks from 1 to ``n``. It may reference the grouping columns
            and ``n``, the number of values in the group.

    Returns:
        One row per group with ``n`` and ``picks``. For each rank, ``picks`` holds the ``value``,
        the number of rows ``below`` that value, and the number of rows equal to it (``ties``).
    """
    x = col("value")
    low = col("low")
    high = col("high")
    values_df = df.select(*group_cols, col(value_col).cast("double").alias("value"))
    values_df = values_df.filter(x.isNotNull() & ~isnan(x))
    contains_rank = (col("rank") - col("below")).between(1, col("ties"))

    log_bucket = floor(signum(x) * log1p(F.abs(x)) * CELLS_PER_E_FOLD)
    buckets = SummaryTable.of(
        _build_histogram(
            values_df,
            group_cols,
            x if is_within_size_limit(df, MAX_BYTES_BY_VALUE) else log_bucket,
        )
        .withColumn("n", F.sum("ties").over(Window.partitionBy(*group_cols)))
        .select("*", posexplode(ranks).alias("slot", "rank"))
        .filter(contains_rank)
    )

    search_keys = [*group_cols, "n", "slot", "rank", "passed"]
    sub_bucket = when(col("ties") <= MAX_ROWS_BY_VALUE, x).otherwise(
        floor((x - low) / (high - low) * CELLS_PER_SPLIT)
    )
    while not (unresolved_df := buckets.rows.filter(low < high)).isEmpty():
        unresolved_buckets = SummaryTable(
            unresolved_df.withColumnRenamed("below", "passed"), buckets.is_small
        )
        candidates_df = unresolved_buckets.attach_to(values_df, group_cols).filter(
            x.between(low, high)
        )
        refined_df = (
            _build_histogram(candidates_df, search_keys, sub_bucket)
            .withColumn("below", col("below") + col("passed"))
            .filter(contains_rank)
            .drop("passed")
        )
        buckets = SummaryTable.of(
            refined_df.unionByName(buckets.rows.filter(low == high))
        )

    order_stat = struct("slot", low.alias("value"), "below", "ties")
    order_stats = sort_array(collect_list(order_stat)).alias("picks")
    return buckets.reshape(
        lambda buckets_df: buckets_df.groupBy(*group_cols, "n").agg(order_stats)
    )


def compute_exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> SummaryTable:
    """Return ``n`` and one column per exact, linearly interpolated quantile for each group."""
    order_stats = find_values_at_ranks(
        df, group_cols, value_col, quantile_ranks(list(quantiles.values()))
    )
    quantile_cols = [
        interpolated_quantile(index, quantile).alias(name)
        for index, (name, quantile) in enumerate(quantiles.items())
    ]
    return order_stats.reshape(
        lambda stats_df: stats_df.select(*group_cols, "n", *quantile_cols)
    )


def quantile_ranks(quantiles: Sequence[float]) -> Column:
    """Return the ranks of the lower and upper neighbours of each quantile."""
    positions = [_quantile_position(quantile) for quantile in quantiles]
    return array(
        *[
            round_fn(pos).cast("long") + 1
            for pos in positions
            for round_fn in (floor, ceil)
        ]
    )


def interpolated_quantile(index: int, quantile: float) -> Column:
    """Interpolate the quantile at ``index`` from the ``picks`` found at ``quantile_ranks``."""
    lower = col("picks")[2 * index]["value"]
    upper = quantile_upper_neighbour(index)["value"]
    return lower + (upper - lower) * (_quantile_position(quantile) % 1).cast("double")


def quantile_upper_neighbour(index: int) -> Column:
    """Return the ``picks`` entry for the smallest value at or above the quantile at ``index``.

    Comparing against this value is equivalent to comparing against the quantile, but avoids
    rounding error.
    """
    return col("picks")[2 * index + 1]


def mean_rank_percentile(below_count: Column, tie_count: Column, n: Column) -> Column:
    """Return a value's mean rank divided by ``n``: 1, 1, 1, 2, 3 give 0.4, 0.4, 0.4, 0.8, 1."""
    return (below_count + (tie_count + 1) / 2) / n


def pivot_ranks(cutoffs: Sequence[float | Column]) -> Column:
    """Return the rank of the pivot value for each percentile cutoff.

    Values below the pivot have a percentile below the cutoff, and values above it have one above
    the cutoff. The pivot alone therefore determines which side of the cutoff any row falls on.
    """
    n = col("n")
    return transform(
        array(*map(lit, cutoffs)),
        lambda cutoff: greatest(lit(1), least(n, floor(n * cutoff + 0.5))),
    )


def min_passing_value(pivot: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the smallest number whose percentile satisfies a predicate on the pivot's cutoff.

    This is the pivot's value if its own percentile passes, otherwise the next larger double.
    """
    value = pivot["value"]
    pivot_passes = predicate(
        mean_rank_percentile(pivot["below"], pivot["ties"], col("n"))
    )
    return when(pivot_passes, value).otherwise(
        value + (F.abs(value) * _OVER_HALF_ULP + math.ulp(0))
    )


def quintile_bounds(ascending: bool | Column = True) -> Column:
    """Return the lower bounds of quintiles 2 to 5, using ``picks`` at the score bin edges.

    A percentile exactly on an edge gets the lower score, so it falls in the lower quintile for
    ascending scores and in the upper quintile for descending scores.
    """

    def lower_bound(pivot: Column, edge: Column) -> Column:
        return min_passing_value(
            pivot, lambda p: (p > edge) | ((p == edge) & ~lit(ascending))
        )

    return zip_with(
        F.slice("picks", 1, len(SCORE_BIN_EDGES)),
        lit(list(SCORE_BIN_EDGES)),
        lower_bound,
    )


def quintile_score(value_col: str, bounds: str, ascending: bool = True) -> Column:
    """Score ``value_col`` from 1 to 5 against a column of ``quintile_bounds``."""
    bin_index_sql = " + ".join(
        f"bigint(`{value_col}` >= {bounds}[{i}])" for i in range(len(SCORE_BIN_EDGES))
    )
    return expr(f"1 + {bin_index_sql}" if ascending else f"5 - ({bin_index_sql})")


def _quantile_position(quantile: float) -> Column:
    return lit(Decimal(str(quantile))) * (col("n") - 1)


def _build_histogram(
    values_df: DataFrame, group_cols: Sequence[str], bucket: Column
) -> DataFrame:
    """Return each bucket's ``low`` and ``high`` values, row count and rows ``below``, per group."""
    cumulative_window = Window.partitionBy(*group_cols).orderBy("low")
    return (
        values_df.groupBy(*group_cols, bucket.alias("cell"))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("*").alias("ties"),
        )
        .withColumn("below", F.sum("ties").over(cumulative_window) - col("ties"))
        .drop("cell")
    )
