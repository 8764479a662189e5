"""Test that approximate results match the exact ones within their documented error bounds."""

import math

import numpy as np
from pyspark.sql.functions import col, exp, floor, lit, rand, randn, when

from tests.support import (
    parametrize_queries,
    fetch_sql_rows,
    fetch_sql_table,
    to_pandas,
)
from tierwise.analytics.approximate import compute_approx_scores
from tierwise.operators.scores import METRICS, with_metric_percentiles
from tierwise.operators.summaries import PROFILE_QUANTILES
from tierwise.sources.scratch import materialize

PERCENTILE_COLUMNS = ["r_pct", "f_pct", "m_pct"]


def assert_near_quantile(actual, values, quantile, slack):
    sorted_values = sorted(values)
    last_index = len(values) - 1
    lower_index = math.floor((quantile - slack) * last_index)
    upper_index = math.ceil((quantile + slack) * last_index)
    assert sorted_values[lower_index] <= actual <= sorted_values[upper_index]


def get_active_customers(folder):
    return fetch_sql_table(folder, "FROM $scored_customers WHERE active")


@parametrize_queries("approx_rfm_scores")
def test_approx_percentiles_are_accurate_monotonic_and_consistent_with_scores(outcome):
    approx = outcome.table
    exact = fetch_sql_table(outcome.folder, "FROM $scored_customers")
    joined = approx.merge(exact, on=["customer_id", "segment"], suffixes=("", "_exact"))
    assert len(joined) == len(approx) == len(exact)
    for column in PERCENTILE_COLUMNS:
        assert ((joined[column] - joined[f"{column}_exact"]).abs() <= 0.005).all()
        assert joined[column].between(0, 1).all()
        assert (joined[column][joined["is_ranked"].eq(False)] == 0).all()
        expected_scores = 1 + sum(
            joined[column] > threshold for threshold in (0.2, 0.4, 0.6, 0.8)
        )
        assert (joined[f"{column[0]}_score"] == expected_scores).all()
        for _, cohort in joined[joined["is_ranked"].eq(True)].groupby("segment"):
            assert cohort.sort_values(f"{column}_exact")[column].is_monotonic_increasing
            assert cohort.groupby(f"{column}_exact")[column].nunique().eq(1).all()


def test_percentiles_stay_within_tolerance_when_sketches_are_compressed_and_merged(
    spark,
):
    customers = materialize(
        spark.range(0, 200_000, numPartitions=16).select(
            col("id").alias("customer_id"),
            lit("A").alias("segment"),
            lit(True).alias("active"),
            floor(col("id") / 300).alias("recency_days"),
            floor(1 / rand(1)).alias("frequency"),
            when(rand(2) < 0.33, 50.0).otherwise(exp(randn(3) * 3)).alias("monetary"),
        )
    )
    approx, exact = (
        to_pandas(df.orderBy("customer_id").select(*PERCENTILE_COLUMNS))
        for df in (
            compute_approx_scores(customers),
            with_metric_percentiles(customers, ["segment"]),
        )
    )
    assert np.abs(approx - exact).max(axis=None) <= 0.005


@parametrize_queries("approx_rep_thresholds")
def test_thresholds_are_within_tolerance_and_counts_are_exact(outcome):
    rows = list(outcome.table.itertuples(index=False))
    portfolios = get_active_customers(outcome.folder).groupby(["rep_name", "segment"])[
        "monetary"
    ]
    assert len(rows) == portfolios.ngroups
    for row in rows:
        spend = portfolios.get_group((row.rep_name, row.segment))
        assert_near_quantile(row.threshold, spend, 0.6, slack=0.002)
        assert (row.n_active, row.n_at_or_above) == (
            len(spend),
            (spend >= row.threshold).sum(),
        )


@parametrize_queries("approx_segment_profile")
def test_segment_profile_is_within_tolerance(outcome):
    rows = list(outcome.table.itertuples(index=False))
    segments = get_active_customers(outcome.folder).groupby("segment")
    assert len(rows) == len(PROFILE_QUANTILES) * segments.ngroups
    for row in rows:
        segment_customers = segments.get_group(row.segment)
        assert row.n_active == len(segment_customers)
        for metric in METRICS:
            value = getattr(row, metric)
            assert_near_quantile(
                value,
                segment_customers[metric],
                PROFILE_QUANTILES[row.stat],
                slack=0.002,
            )


@parametrize_queries("approx_period_buyers")
def test_buyer_counts_are_within_tolerance_and_order_counts_are_exact(outcome):
    exact = fetch_sql_rows(outcome.folder, "FROM $period_buyers")
    approx = list(outcome.table.itertuples(index=False))
    for row, (*exact_fields, exact_buyers) in zip(
        sorted(approx), sorted(exact), strict=True
    ):
        assert list(row[:-1]) == exact_fields
        assert abs(row.n_buyers - exact_buyers) <= max(1, 0.03 * exact_buyers)
