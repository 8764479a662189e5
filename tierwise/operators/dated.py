"""Helpers for processing multiple scoring dates in one plan, keyed by ``snapshot_date``."""

from collections.abc import Mapping, Sequence
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, when

DATED_ROWS_PER_TASK = 2_000_000
SORTED_ROWS_PER_TASK = 500_000


def cross_join_dates(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Repeat each row once per date.

    A single date becomes a literal, which Catalyst drops from join keys.
    """
    snapshot_date = lit(dates[0]) if len(dates) == 1 else explode(lit(list(dates)))
    return df.withColumn("snapshot_date", snapshot_date)


def estimate_partitions_for_dates(
    dates: Sequence[date], *tables: DataFrame
) -> int | None:
    """Estimate the partition count for cross joining the largest table with ``dates``.

    Spark sizes partitions by input bytes and cannot anticipate the row explosion. Returns None to
    let Spark choose.
    """
    if len(dates) == 1:
        return None
    n_output_rows = max(table.count() for table in tables) * len(dates)
    return _at_least_default_parallelism(
        tables[0].sparkSession, ceil(n_output_rows / DATED_ROWS_PER_TASK)
    )


def estimate_partitions_for_snapshots(snapshots: DataFrame) -> int | None:
    """Estimate the partition count for sorting stored snapshot rows.

    Spark sizes partitions by compressed bytes, and dates, segments and tiers compress to almost
    nothing. Returns None to let Spark choose.
    """
    return _at_least_default_parallelism(
        snapshots.sparkSession, ceil(snapshots.count() / SORTED_ROWS_PER_TASK)
    )


def repartition_by_customer(df: DataFrame, tasks: int | None) -> DataFrame:
    """Hash-partition by customer into ``tasks`` partitions, if given. Assumes few rows per customer."""
    return df.repartition(tasks, "customer_id") if tasks else df


def select_by_snapshot_date(choices: Mapping[date, Column]) -> Column:
    """Return the expression in ``choices`` that matches the row's ``snapshot_date``."""
    snapshot_date = col("snapshot_date")
    return coalesce(
        *[when(snapshot_date == key, choice) for key, choice in choices.items()]
    )


def _at_least_default_parallelism(spark: SparkSession, tasks: int) -> int | None:
    return max(tasks, spark.sparkContext.defaultParallelism) if tasks > 1 else None
