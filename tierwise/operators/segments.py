"""The manually maintained segment list, which defines who is scored and under which policy."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, max_by, when

from tierwise.operators.dated import select_by_snapshot_date, cross_join_dates
from tierwise.operators.joins import broadcast_if_small


def get_current_entries(
    entries: DataFrame, dates: Sequence[date], num_partitions: int | None = None
) -> DataFrame:
    """Return each customer's latest entry as of each date, taking all fields from that entry.

    The shuffle happens before rows are replicated per date.

    Args:
        num_partitions: The number of partitions for the replication. Spark chooses it by default.
    """
    agg_fns = {
        "customer_name": partial(max_by, "customer_name"),
        "segment": partial(max_by, "segment"),
        "n_entries": lambda entry_id: F.sum(
            when(entry_id.isNotNull(), col("n_entries"))
        ),
    }
    entry_id_as_of = {
        day: when(col("loaded_on") <= day, col("entry_id")) for day in dates
    }
    per_date_aggs = [
        agg_fn(entry_id).alias(f"{name} {day}")
        for name, agg_fn in agg_fns.items()
        for day, entry_id in entry_id_as_of.items()
    ]
    valid_df = entries.filter(
        col("customer_id").isNotNull() & (col("loaded_on") <= max(dates))
    )
    if num_partitions:
        valid_df = _get_latest_daily_entries(valid_df).repartition(
            num_partitions, "customer_id"
        )
    else:
        valid_df = valid_df.withColumn("n_entries", lit(1))
    return (
        cross_join_dates(valid_df.groupBy("customer_id").agg(*per_date_aggs), dates)
        .select(
            "snapshot_date",
            "customer_id",
            *[
                select_by_snapshot_date({d: col(f"{name} {d}") for d in dates}).alias(
                    name
                )
                for name in agg_fns
            ],
        )
        .filter("n_entries > 0")
    )


def filter_entries_without_customer(entries: DataFrame, as_of: date) -> DataFrame:
    """Return entries loaded by ``as_of`` with a null ``customer_id``, for manual correction."""
    return entries.filter(col("customer_id").isNull() & (col("loaded_on") <= as_of))


def with_policy(df: DataFrame, policy: DataFrame) -> DataFrame:
    """Join the policy on an exact ``segment`` match and add ``has_policy``."""
    typed_policy = policy.withColumns(
        {name: col(name).cast("long") for name in ("window_days", "recency_limit")}
    )
    joined_df = df.join(broadcast_if_small(typed_policy), "segment", "left")
    return joined_df.withColumn("has_policy", col("window_days").isNotNull())


def get_policy_windows(policy: DataFrame) -> list[int]:
    """Return the policy's distinct lookback windows in days, in ascending order."""
    return sorted(policy.agg(collect_set("window_days")).first()[0])


def _get_latest_daily_entries(entries: DataFrame) -> DataFrame:
    """Keep the latest entry per customer and load date, so even a hot customer fits in one task."""
    return entries.groupBy("customer_id", "loaded_on").agg(
        *[
            max_by(name, "entry_id").alias(name)
            for name in ("customer_name", "segment")
        ],
        count("entry_id").alias("n_entries"),
        F.max("entry_id").alias("entry_id"),
    )
