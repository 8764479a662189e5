import random
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from tests.support import create_df, rows_of
from tierwise.functions import dates, display, money, tiers


def evaluate_cases(spark, data_type, cases, expression):
    """Evaluate ``expression`` with each key of ``cases`` as column ``x``; return ``{input: result}``."""
    return dict(
        rows_of(
            create_df(spark, f"x {data_type}", [(x,) for x in cases]).select(
                "x", expression
            )
        )
    )


def test_elapsed_days_are_floored_relative_to_midnight(spark):
    cases = {
        datetime(2024, 6, 30, 10): -1,
        datetime(2024, 6, 30): 0,
        datetime(2024, 6, 29, 10): 0,
        datetime(2024, 6, 29, microsecond=1): 0,
        datetime(2024, 6, 29): 1,
        None: None,
    }
    elapsed = dates.elapsed_days("x", date(2024, 6, 30))
    assert evaluate_cases(spark, "timestamp_ntz", cases, elapsed) == cases


def test_date_range_includes_full_start_and_end_days(spark):
    cases = {
        datetime(2023, 9, 2, 23, 59, 59, 999999): False,
        datetime(2023, 9, 3): True,
        datetime(2024, 4, 6, 23, 59, 59, 999999): True,
        datetime(2024, 4, 7): False,
    }
    in_range = dates.is_in_date_range("x", date(2023, 9, 3), date(2024, 4, 6))
    assert evaluate_cases(spark, "timestamp_ntz", cases, in_range) == cases


def test_timestamps_are_parsed_strictly_into_utc(spark):
    cases = {
        "2024-05-31 14:05:00": datetime(2024, 5, 31, 14, 5),
        "2024-05-31T14:05:00Z": datetime(2024, 5, 31, 14, 5),
        "2024-05-31T20:05:00-06:00": datetime(2024, 6, 1, 2, 5),
        "2024-05-31T14:05:00+05:30": datetime(2024, 5, 31, 8, 35),
        "2024-05-31T14:05:00-00:30": datetime(2024, 5, 31, 14, 35),
        "2023-09-03 00:30:00": datetime(2023, 9, 3, 0, 30),
    } | dict.fromkeys(
        [
            "2024-05-31T14:05:00",
            "2024-05-31 14:05:00Z",
            "2024-05-31 14:05:00\n",
            "2024-05-31 14:05:00.5",
            "2024-05-31 24:00:00",
            "2024-05-31 14:05:60",
            "2024-05-31T14:05:00+25:00",
            "2023-02-29 00:00:00",
            "0000-01-01 00:00:00",
            "2024-5-31 14:05:00",
            "2024-05-31",
            "",
        ]
    )
    assert evaluate_cases(spark, "string", cases, dates.parse_utc(col("x"))) == cases


def test_instant_to_utc_handles_dst_overlap(spark):
    cases = {
        "2024-04-07T02:30:00Z": datetime(2024, 4, 7, 2, 30),
        "2024-04-07T03:30:00Z": datetime(2024, 4, 7, 3, 30),
    }
    utc = dates.instant_to_utc(col("x").cast("timestamp"))
    assert evaluate_cases(spark, "string", cases, utc) == cases


def test_money_rounds_half_up_and_handles_extreme_values(spark):
    cases = {
        0.00005: 0.0001,
        -0.00005: 0.0,
        1.23444: 1.2344,
        1e20: 1e20,
        float("inf"): 0,
        None: 0,
    }
    rounded = money.round_money(money.amount_or_zero(col("x")))
    assert evaluate_cases(spark, "double", cases, rounded) == cases


@pytest.mark.parametrize("largest", [10**9, 10**15])
def test_money_sum_is_exact_and_order_independent(spark, largest):
    rng = random.Random(largest)
    units = [rng.randrange(largest) for _ in range(2000)]
    units += [1 - unit for unit in units]
    totals = set()
    for _ in range(3):
        amounts = create_df(spark, "x double", [(unit / 10_000,) for unit in units])
        totals.add(amounts.agg(money.money_sum("x")).first()[0])
        rng.shuffle(units)
    assert totals == {float(Fraction(sum(units), 10_000))}


def test_money_sum_does_not_overflow_int64(spark):
    amounts = create_df(spark, "x double, n bigint", [(5000.25, 10**12), (0.5, 2)])
    assert amounts.agg(money.money_sum("x", "n")).first()[0] == pytest.approx(
        5000.25e12 + 1, 1e-15
    )


def test_score_bins_are_right_closed(spark):
    cases = {0.0: 1, 0.2: 1, 0.2000001: 2, 0.4: 2, 0.6: 3, 0.8: 4, 0.81: 5, 1.0: 5}
    assert (
        evaluate_cases(spark, "double", cases, tiers.percentile_to_score(col("x")))
        == cases
    )


def test_tier_label_lists_rfm_criteria_met(spark):
    cases = {label: label for label in tiers.TIERS[:7]} | {
        "": "other",
        "-RFM": "inactive",
    }
    x = col("x")
    tier = tiers.assign_tier(
        ~x.contains("-"), *[x.contains(letter) for letter in "RFM"]
    )
    assert evaluate_cases(spark, "string", cases, tier) == cases


def test_movement_compares_tier_ranks(spark):
    cases = [
        (None, "R", "new"),
        ("RF", "FM", "stable"),
        ("M", "R", "up"),
        ("other", "inactive", "down"),
        ("retired tier", "inactive", "up"),
    ]
    df = create_df(spark, "was string, now string, expected string", cases)
    assert rows_of(df.select("was", "now", tiers.movement("was", "now"))) == cases


def test_format_money_rounds_half_to_even(spark):
    cases = {
        1234.5: "Q1,234",
        1235.5: "Q1,236",
        0.0: "Q0",
        -1500.0: "Q-1,500",
        -0.3: "Q-0",
    }
    assert (
        evaluate_cases(spark, "double", cases, display.format_money(col("x"), "Q"))
        == cases
    )


def test_format_percent_rounds_half_to_even(spark):
    cases = {281: "14.0%", 283: "14.2%", 3: "0.2%", 2000: "100.0%", None: ""}
    formatted = display.format_percent(display.percent("x", lit(2000)), 1)
    assert evaluate_cases(spark, "bigint", cases, formatted) == cases
