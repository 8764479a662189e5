"""Row numbers, running totals and percentiles within groups that are too large for one task.

Rows are range-partitioned evenly by the sort order. Each partition is processed independently
and then offset by the total of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tierwise.functions.tiers import SCORE_BIN_EDGES
from tierwise.operators.joins import SummaryTable, join_dimension
from tierwise.operators.order_statistics import (
    mean_rank_percentile,
    pivot_ranks,
    quintile_bounds,
    quintile_score,
    find_values_at_ranks,
)
from tierwise.sources.scratch import materialize


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    weight: str | None = None,
) -> DataFrame:
    """Add ``list_position``, the 1-based row number within each group.

    Args:
        group_cols: May be empty, to number the whole table.
        order_by: Must uniquely order the rows of a group, so that tied values can be split
            across partitions.
        weight: A column to sum. Adds ``running_total``, over the current and all preceding rows
            of the group, and ``group_total``.
    """
    if not group_cols:
        single_group_df = df.withColumn("everything", lit(True))
        return with_row_number(single_group_df, ["everything"], order_by, weight).drop(
            "everything"
        )

    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {"slice": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partition_keys = [*group_cols, "slice"]
    partition_stats = partitioned_df.groupBy(*partition_keys).agg(
        count("*").alias("size"),
        F.min("serial").alias("first"),
        F.sum(weight or lit(0)).alias("total"),
    )

    # These windows process one row per range partition, regardless of the group's size.
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy("slice")
    offsets = {
        "shift": F.sum("size").over(cumulative_window) - col("size") - col("first") + 1
    }
    new_cols = {"list_position": col("serial") + col("shift")}
    if weight:
        offsets["carried"] = F.sum("total").over(cumulative_window) - col("total")
        offsets["group_total"] = F.sum("total").over(group_window)
        partition_window = Window.partitionBy(*partition_keys).orderBy("serial")
        new_cols["running_total"] = col("carried") + F.sum(weight).over(
            partition_window
        )

    partition_offsets = SummaryTable.of(
        partition_stats.withColumns(offsets).select(*partition_keys, *offsets)
    )
    numbered_df = partition_offsets.attach_to(
        partitioned_df, partition_keys
    ).withColumns(new_cols)
    return numbered_df.drop("slice", "serial", "shift", "carried")


def with_percentile(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's exact mean-rank percentile in its group. ``df`` should be materialized."""
    join_keys = [*group_cols, value_col]
    counts_df = df.groupBy(*join_keys).agg(count("*").alias("ties"))
    ranked_df = with_row_number(counts_df, group_cols, [col(value_col)], weight="ties")
    tie_count = col("ties")
    percentile = mean_rank_percentile(
        col("running_total") - tie_count, tie_count, col("group_total")
    )
    return join_dimension(
        df,
        ranked_df.select(*join_keys, percentile.alias(output_col)),
        join_keys,
        "left",
    )


def compute_low_cardinality_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> SummaryTable:
    """Compute each distinct value's mean-rank percentile, for columns like days or order counts."""
    group_window = Window.partitionBy(*group_cols)
    tie_count = col("count")
    below_count = F.sum(tie_count).over(group_window.orderBy(value_col)) - tie_count
    percentile = mean_rank_percentile(
        below_count, tie_count, F.sum(tie_count).over(group_window)
    )
    counts_df = df.groupBy(*group_cols, value_col).count()
    return SummaryTable.of(
        counts_df.select(*group_cols, value_col, percentile.alias(output_col))
    )


def with_quintiles(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Score a numeric column from 1 to 5 by mean-rank percentile. ``df`` should be materialized.

    Adds ``score_ascending`` and ``score_descending`` within the group, and ``score_overall``
    across all rows. Equal values get the same score, and null values get null scores.
    """
    expanded_df = df.withColumn("overall", explode(lit([False, True]))).withColumns(
        {name: when(~col("overall"), col(name)) for name in group_cols}
    )
    pivots = find_values_at_ranks(
        expanded_df, ["overall", *group_cols], value_col, pivot_ranks(SCORE_BIN_EDGES)
    )
    bound_cols = quintile_bounds().alias("rising"), quintile_bounds(
        ascending=False
    ).alias("falling")
    group_bounds = pivots.reshape(
        lambda pivots_df: pivots_df.filter("not overall").select(
            *group_cols, *bound_cols
        )
    )
    overall_bounds = pivots.rows.filter("overall").select(*bound_cols).first()
    score_cols = {
        "score_ascending": quintile_score(value_col, "rising"),
        "score_descending": quintile_score(value_col, "falling", ascending=False),
        "score_overall": quintile_score(value_col, "rising_overall"),
    }
    return (
        group_bounds.attach_to(df, group_cols, "left")
        .withColumn(
            "rising_overall",
            lit(overall_bounds and overall_bounds.rising).cast("array<double>"),
        )
        .withColumns(score_cols)
        .select(*df.columns, *score_cols)
    )
