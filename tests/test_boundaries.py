"""Test exact boundary values of the business rules, which random data rarely hits."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import assert_same_rows, create_df, rows_of, create_materialized_df
from tests.worked_example import AS_OF, PREVIOUS_AS_OF
from tierwise import Rules
from tierwise.analytics.quality import find_amount_outliers
from tierwise.analytics.revenue import (
    compute_revenue_concentration,
    compute_volume_bridge,
)
from tierwise.operators.rates import build_daily_rates, get_latest_rates
from tierwise.operators.scores import CutPoints
from tierwise.sources.schemas import EXTRACT_SCHEMAS

FX_RATE_ROWS = [
    (5, 3, PREVIOUS_AS_OF, 9.0, 1),
    (
        6,
        3,
        PREVIOUS_AS_OF,
        2.0,
        5,
    ),  # Entered later on the same day, so it takes precedence.
    (9, 3, PREVIOUS_AS_OF - timedelta(1), 7.0, 1),
    (
        1,
        3,
        AS_OF,
        None,
        1,
    ),  # A null rate defaults to 1; the previous rate is not forward-filled.
]


def test_latest_rate_uses_last_entered_quote_on_most_recent_day(spark):
    rates = get_latest_rates(
        create_df(spark, EXTRACT_SCHEMAS["fx_rates"], FX_RATE_ROWS),
        [PREVIOUS_AS_OF, AS_OF],
        Rules(),
    )
    assert_same_rows(
        rates, [(PREVIOUS_AS_OF, 3, 6, PREVIOUS_AS_OF, 2.0), (AS_OF, 3, 1, AS_OF, 1.0)]
    )


def test_daily_rates_are_forward_filled_until_next_quote(spark):
    quotes = create_df(spark, EXTRACT_SCHEMAS["fx_rates"], FX_RATE_ROWS)
    daily_rates = build_daily_rates(quotes, date(2024, 6, 1), AS_OF, Rules()).orderBy(
        "day"
    )
    assert [rate for *_, rate in rows_of(daily_rates)] == [7.0] + [2.0] * 15 + [1.0]


def test_customer_exactly_at_all_cut_points_gets_rfm_tier(spark):
    schema = """
        customer_id bigint, recency_days bigint, frequency bigint, monetary double, active boolean,
        segment string, rep_name string, recency_limit bigint, frequency_cut double"""
    rows = [(n, 34 - n, n, 10 * n, True, "A", "Ana", 31, 0.6) for n in range(1, 6)]
    scored_df = CutPoints(
        create_materialized_df(spark, schema, rows), [0.5], cohort=["segment"]
    ).score()
    tiers = dict(rows_of(scored_df.select("customer_id", "tier")))
    assert tiers == {1: "other", 2: "other", 3: "RFM", 4: "RFM", 5: "RFM"}


def test_abc_class_ends_when_preceding_cumulative_share_equals_threshold(spark):
    rows = [(1, "A", 0.8), (2, "A", 0.15), (3, "A", 0.05), (4, "A", 0.0)]
    customers = create_df(
        spark, "customer_id bigint, segment string, monetary double", rows
    )
    actual = compute_revenue_concentration(customers).select(
        "customer_id", "running_percent", "abc_class"
    )
    assert_same_rows(actual, [(1, 80.0, "A"), (2, 95.0, "B"), (3, 100.0, "C")])


@pytest.mark.parametrize("size", [6, 40])
def test_outlier_must_strictly_exceed_twenty_times_median(spark, large_scale, size):
    half = size // 2
    amounts = [3.0001, 3.0] + [0.2] * (half - 2) + [0.1] * half + [0.0, -5.0]
    below_min_orders_rows = [
        (100 + n, 2, amount) for n, amount in enumerate([1, 1, 1, 500])
    ]
    rows = [(n, 1, amount) for n, amount in enumerate(amounts)] + below_min_orders_rows
    facts = create_df(spark, "order_id bigint, customer_id bigint, amount double", rows)
    assert rows_of(find_amount_outliers(facts)) == [(0, 1, 3.0001, 0.15, size)]


def test_equal_spend_is_flat_despite_floating_point_error(spark):
    may = datetime(2024, 5, 1)
    june = datetime(2024, 6, 1)
    rows = [
        (1, "A", may, 0.1),
        (1, "A", may, 0.2),
        (1, "A", june, 0.3),
        (2, "A", june, 0.0),
    ]
    schema = (
        "customer_id bigint, segment string, ordered_at timestamp_ntz, amount double"
    )
    bridge = compute_volume_bridge(
        create_df(spark, schema, rows), (may.date(),) * 2, (june.date(),) * 2
    )
    assert sorted(rows_of(bridge)) == [
        ("A", "flat", 1, 0.3, 0.3, 0),
        ("A", "gained", 1, 0, 0, 0),
    ]
