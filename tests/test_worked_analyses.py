"""Test the analytics queries against hand-calculated results, mostly from the worked example."""

import json
from datetime import date, datetime, timedelta

import pytest

from tests import worked_example as worked
from tests.support import (
    assert_same_rows,
    create_df,
    parametrize_example_query,
    rows_of,
    write_extracts,
)
from tests.worked_example import AS_OF, PREVIOUS_AS_OF, make_order
from tierwise import ScoringPlan
from tierwise.analytics import history, quality
from tierwise.models.markov import forecast_tier_mix
from tierwise.queries.catalogue import QUERIES
from tierwise.queries.common import Setup
from tierwise.sources import schemas

LISTED_ON = date(2023, 1, 1)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a named query on the worked example with table overrides."""

    def run_query(name: str, **tables) -> list[tuple]:
        return rows_of(
            QUERIES[name](
                spark, write_extracts(tmp_path / "in", **worked.TABLES | tables)
            )
        )

    return run_query


def listed(segments: str) -> list[tuple]:
    return [
        (key, key, "", segment, LISTED_ON)
        for key, segment in enumerate(segments, start=1)
    ]


def make_orders_with_gaps(contact_id: int, last_date: date, *gaps: int) -> list[tuple]:
    """Build a contact's orders, starting at ``last_date`` and stepping back by each gap in days."""
    days = [last_date - timedelta(sum(gaps[:count])) for count in range(len(gaps) + 1)]
    return [
        make_order(contact_id * 1000 + n, str(day), contact_id, 1)
        for n, day in enumerate(days)
    ]


def test_query_config_derives_dates_from_as_of_date():
    default, custom = Setup(), Setup(date(2025, 3, 4))
    assert (default.half_year_start, default.trial_date) == (
        date(2024, 1, 1),
        date(2024, 3, 31),
    )
    assert default.trial_period == (date(2024, 4, 1), date(2024, 6, 29))
    assert custom.half_year[::5] == [
        date(2024, 9, 30),
        date(2024, 12, 15),
        date(2025, 2, 28),
    ]


# Tier change attribution


def get_spend_change_causes(ask, *orders, fx_rates=()) -> set:
    tables = {
        "contacts": [],
        "customer_segments": listed("BBB"),
        "fx_rates": list(fx_rates),
    }
    rows = ask("tier_change_causes", sales_orders=list(orders), **tables)
    return {(row[0], *row[5:]) for row in rows if row[4] == "M"}


def test_attributes_change_to_threshold_drop_not_small_spend_increase(ask):
    # The threshold falls from 460 to 150.2 as an order expires; customer 2 goes from 350 to 351.
    baseline = [
        make_order(n, "2024-01-10", n, amount)
        for n, amount in ((1, 10), (2, 350), (3, 100))
    ]
    changes = make_order(4, "2022-07-01", 3, 800), make_order(5, "2024-06-20", 2, 1)
    assert get_spend_change_causes(ask, *baseline, *changes) == {
        (2, "gained", "bar_moved"),
        (3, "lost", "own_metric"),
    }


def test_attributes_change_to_both_spend_increase_and_threshold_drop(ask):
    # Customer 2 goes from 100 to 200, and the threshold from 260 to 160.
    baseline = [
        make_order(n, "2024-01-10", n, amount)
        for n, amount in ((1, 10), (2, 100), (3, 150))
    ]
    changes = make_order(4, "2022-07-01", 3, 750), make_order(5, "2024-06-20", 2, 100)
    assert get_spend_change_causes(ask, *baseline, *changes) == {
        (2, "gained", "both"),
        (3, "lost", "own_metric"),
    }


def test_attributes_change_to_exchange_rates_when_only_rate_changes(ask):
    orders = make_order(1, "2024-01-10", 1, 100), make_order(
        2, "2024-01-10", 2, 90, currency=3
    )
    causes = get_spend_change_causes(
        ask, *orders, fx_rates=[(1, 3, date(2024, 6, 16), 0.5, 1)]
    )
    assert causes == {(1, "lost", "exchange_rates"), (2, "gained", "exchange_rates")}


@parametrize_example_query("tier_change_causes")
def test_attributes_order_driven_changes_to_own_metric(outcome):
    changes = {
        (row[0], row[4], row[5]) for row in outcome.rows if row[6] == "own_metric"
    }
    gained = {
        (customer_id, letter, "gained")
        for customer_id, letters in ((1, "RF"), (2, "RF"), (3, "RM"))
        for letter in letters
    }
    assert (
        changes == gained | {(5, "R", "lost"), (9, "M", "lost")}
        and len(outcome.rows) == 8
    )


# Monitoring and data quality


def test_recency_expires_at_earlier_of_limit_and_window(ask):
    orders = [
        make_order(
            1, "2024-06-05", 1, 1
        ),  # Leaves the 30-day window before the 45-day limit.
        make_order(2, "2024-06-15", 2, 1),  # Still in the window at the next snapshot.
        make_order(
            3, "2024-06-13", 3, 1
        ),  # Reaches the limit the day before the next snapshot.
        make_order(4, "2024-06-13 00:00:01", 4, 1),
    ]
    policy = [("A", 30, 45, 0.6), ("B", 720, 31, 0.6)]
    rows = ask(
        "recency_watch_list",
        sales_orders=orders,
        segment_policy=policy,
        customer_segments=listed("AABB"),
    )
    assert {row[0]: row[-1] for row in rows} == {
        1: date(2024, 7, 5),
        3: date(2024, 7, 14),
    }


@pytest.mark.parametrize("limit, status", [(29, "quoted"), (28, "stale")])
def test_fx_quote_is_stale_after_age_limit(example, limit, status):
    assert_same_rows(
        quality.compute_fx_rate_exposure(
            ScoringPlan(example, AS_OF), stale_after_days=limit
        ),
        [
            (1, "GTQ", status, 29, 14, 2877.0),
            (2, "USD", "no_quote", None, 1, 400.0),
            (3, None, status, 29, 1, 800.0),
            (4, None, "blank_quote", 29, 1, 100.0),
        ],
    )


def test_entry_lag_uses_calendar_days_and_deduplicates_orders(ask):
    def make_entered_order(order_id: int, entered_at: str) -> tuple:
        return (
            *make_order(order_id, "2024-03-01 23:00", 1, 1)[:-1],
            datetime.fromisoformat(entered_at),
        )

    orders = [
        make_entered_order(1, "2024-02-29"),
        make_entered_order(2, "2024-03-02"),
        make_entered_order(3, "2024-03-08 23:59"),
    ]
    rows = ask(
        "order_entry_lag",
        sales_orders=[*orders, *[make_entered_order(4, "2024-05-31")] * 2],
    )
    assert [row[2:] for row in sorted(rows)] == [
        (4, n, 25.0 * n) for n in (1, 2, 2, 3, 3, 3, 3, 3)
    ]


@parametrize_example_query("order_drop_reasons")
def test_each_dropped_order_has_one_reason(outcome):
    reasons = ("not_confirmed", "future", "no_contact", "no_segment", "no_policy")
    expected = [
        (1, "scored", 13, 13),
        (1, "before_window", 2, 2),
        (7, "other_company", 1, 1),
    ]
    assert_same_rows(outcome.rows, expected + [(1, reason, 1, 1) for reason in reasons])


@parametrize_example_query("unsegmented_buyers")
def test_finds_buyers_without_segment_entry_or_policy(outcome):
    order_stats = (1, datetime(2024, 6, 1), 7.0)
    assert_same_rows(
        outcome.rows,
        [(12, "no_policy", "Z", *order_stats), (13, "no_entry", None, *order_stats)],
    )


def test_dominant_account_share_threshold_is_inclusive(ask):
    contact_ids = [5] * 997 + [1, 101, 2]
    orders = [
        make_order(order_id, "2024-06-01", contact_id, 1)
        for order_id, contact_id in enumerate(contact_ids)
    ]
    assert_same_rows(
        ask("approx_dominant_accounts", sales_orders=orders),
        [(1, 5, 997, 1000), (1, 1, 2, 1000)],
    )


def test_reference_name_comes_from_latest_message_with_a_name(ask):
    def make_message(message_id: int, day: int, **fields) -> tuple:
        record = {"id": 1, "date_order": "2024-07-01 00:00:00", **fields}
        return message_id, datetime(2024, 7, day), json.dumps(record)

    feed = [
        make_message(2, 12, partner_id=[1, ""], user_id=[9, "Ana"]),
        make_message(1, 12, partner_id=[1, "tied"], currency_id=2),
        *[make_message(3, 13, partner_id=[1])] * 2,
        make_message(4, 14, partner_id=[1, "rejected"], amount_untaxed="?"),
    ]
    expected = [
        ("contact", 1, "", 3, True),
        ("rep", 9, "Ana", 1, False),
        ("currency", 2, None, 1, True),
    ]
    assert_same_rows(ask("reference_names", order_feed=feed), expected)


# Policy calibration


def test_suggested_limit_covers_exactly_90_percent_of_gaps(ask):
    orders = make_orders_with_gaps(1, AS_OF, 1, 2, 3, 4, 5, 6, 7, 31, 32, 42)
    assert_same_rows(
        ask("purchase_cycles", sales_orders=orders * 2),
        [("A", 10, 5.5, 25.0, 33.0, 32, 31, 80.0)],
    )


def test_suggested_window_is_multiple_of_30_days_capped_at_history_length(ask):
    orders = make_orders_with_gaps(
        1, AS_OF, *[15] * 98, 61, 181
    ) + make_orders_with_gaps(12, AS_OF, 100)
    assert_same_rows(
        ask("window_calibration", sales_orders=orders),
        [
            ("A", 100, 1712, 15, 61, 90, False, False, 180, 99.0),
            ("Z", 1, 100, 100, 100, 100, True, True, None, None),
        ],
    )


@parametrize_example_query("recalibrated_tiers")
def test_longer_recency_limit_upgrades_only_newly_recent_customer(outcome):
    limits = {"A": 89, "B": 181, "C": 167}
    expected = [
        (
            customer_id,
            segment,
            limits[segment],
            tier,
            *(("RFM", "up") if customer_id == 5 else (tier, "stable")),
        )
        for (customer_id, *_, tier), segment in zip(
            worked.EXPECTED_SCORES, "AAAAAAAAABC"
        )
    ]
    assert_same_rows(outcome.rows, expected)


def test_sweep_cutoffs_are_inclusive(ask):
    # Frequency percentiles run from 0.2 to 1 in steps of 0.2; spend quantiles 0 to 1 in steps of 0.25.
    orders = [
        row
        for key in range(1, 6)
        for row in make_orders_with_gaps(key, AS_OF, *[1] * (key - 1))
    ]
    rows = ask(
        "policy_cut_sweep",
        sales_orders=orders,
        contacts=[],
        customer_segments=listed("AAAAA"),
    )

    def get_tier_sizes(f_cut: int, m_cut: int) -> set:
        return {row[3:] for row in rows if row[:2] == (f_cut, m_cut)}

    assert get_tier_sizes(60, 60) == {
        ("R", 2, 0, 3.0),
        ("RF", 1, 0, 3.0),
        ("RFM", 2, 0, 9.0),
    }
    assert get_tier_sizes(50, 50) == {("R", 2, 0, 3.0), ("RFM", 3, 1, 12.0)}
    assert get_tier_sizes(80, 75) == {("R", 3, 1, 6.0), ("RFM", 2, 0, 9.0)}
    assert get_tier_sizes(75, 80) == {
        ("R", 3, 1, 6.0),
        ("RF", 1, 1, 4.0),
        ("RFM", 1, 0, 5.0),
    }


@parametrize_example_query("score_grid")
def test_score_grid_includes_only_active_customers(outcome):
    expected = [
        (
            "B" if customer_id == 10 else "A",
            r,
            f,
            m,
            1,
            100.0 if customer_id == 10 else 12.5,
            *map(float, metrics),
        )
        for customer_id, _, *metrics, r, f, m, tier in worked.EXPECTED_SCORES
        if tier != "inactive"
    ]
    assert_same_rows(outcome.rows, expected)


def test_plain_order_window_bounds_are_inclusive(ask):
    def make_plain_order(
        order_id: int, customer_id: int, days_ago: int, price: float, status: str = "F"
    ) -> tuple:
        return (
            order_id,
            customer_id,
            status,
            price,
            datetime(2001, 8, 1) - timedelta(days_ago),
        )

    orders = [
        make_plain_order(1, 1, 0, 5),
        make_plain_order(2, 1, 180, 5, "O"),
        make_plain_order(3, 2, 31, 20),
        make_plain_order(4, 3, 32, 1),
    ]
    orders += [
        make_plain_order(5, 4, 181, 9),
        make_plain_order(6, 4, -1, 9),
        make_plain_order(7, 4, 5, 9, "P"),
        make_plain_order(8, 5, 5, 9),
    ]
    customers = [(key, None if key == 3 else 1, "AUTOMOBILE") for key in range(1, 5)]
    assert_same_rows(
        [
            row[:1] + row[2:]
            for row in ask("plain_order_tiers", orders=orders, customer=customers)
        ],
        [
            (1, 0, 2, 10.0, 4, 5, 4, "RF"),
            (2, 31, 1, 20.0, 2, 3, 5, "RM"),
            (3, 32, 1, 1.0, 1, 3, 2, "M"),
            (4, 180, 0, 0.0, 1, 1, 1, "inactive"),
        ],
    )


# Customer history


def test_tier_transitions_for_one_time_buyer(ask):
    # Of the 12 snapshots, the customer is listed from the 2nd, buys by the 3rd and is recent in three.
    tables = {"customer_segments": [(1, 1, "", "A", date(2024, 1, 31))]}
    rows = ask(
        "tier_transitions", sales_orders=[make_order(1, "2024-02-15", 1, 1)], **tables
    )
    expected = [
        ("inactive", "RM", 1, 1.0),
        ("RM", "RM", 2, 2 / 3),
        ("RM", "M", 1, 1 / 3),
        ("M", "M", 6, 1.0),
    ]
    assert_same_rows([row[1:] for row in rows], expected)


def test_forecast_treats_tier_without_outgoing_transitions_as_absorbing(spark):
    current_df = create_df(spark, "segment string, tier string", [("A", "R")] * 8)
    schema = "segment string, tier_from string, tier_to string, probability double"
    transitions_df = create_df(
        spark, schema, [("A", "R", "R", 0.75), ("A", "R", "other", 0.25)]
    )
    forecast = rows_of(forecast_tier_mix(current_df, transitions_df, 2))
    expected = [
        ("R", 0, 8.0),
        ("R", 1, 6.0),
        ("R", 2, 4.5),
        ("other", 1, 2.0),
        ("other", 2, 3.5),
    ]
    assert len(forecast) == 27
    assert_same_rows([row[1:] for row in forecast if row[3]], expected)


@parametrize_example_query("tier_backtest")
def test_backtest_period_bounds_are_inclusive(outcome):
    # In March, customers 5 and 7 are RM, 6 is RF, 8 is other and 9 is FM. Order 1 is a day too late.
    assert_same_rows(
        outcome.rows,
        [
            ("A", "inactive", 4, 4, 100.0, 5, 1500.0, 375.0),
            ("A", "RM", 2, 1, 50.0, 1, 40.0, 20.0),
            ("B", "inactive", 1, 1, 100.0, 1, 5.0, 5.0),
            ("C", "inactive", 1, 0, 0.0, 0, 0.0, 0.0),
            *[("A", tier, 1, 0, 0.0, 0, 0.0, 0.0) for tier in ("RF", "FM", "other")],
        ],
    )


def test_late_order_entered_at_midnight_restates_its_customer_and_a_peer(ask):
    on_time_order = (
        *make_order(1, "2024-05-30", 1, 50)[:-1],
        datetime(2024, 5, 31, 23, 59, 59),
    )
    late_order = (*make_order(2, "2024-05-31", 2, 60)[:-1], datetime(2024, 6, 1))
    assert_same_rows(
        ask("late_order_restatement", sales_orders=[on_time_order, late_order]),
        [
            (1, "A", 1, 1, 1, 1, 50.0, 50.0, "RM", "RF"),
            (2, "A", 180, 0, 0, 1, 0.0, 60.0, "inactive", "RFM"),
        ],
    )


@parametrize_example_query("daily_active_customers")
def test_daily_counts_change_when_window_or_recency_limit_expires(outcome):
    counts = {
        (row[1].month, row[1].day): row[2:] for row in outcome.rows if row[0] == "A"
    }
    days = [(1, 1), (1, 2), (2, 2), (2, 3), (6, 28), (6, 29), (6, 30)]
    assert len(outcome.rows) == 3 * 182
    active_and_recent = [counts[day][1:] for day in days]
    assert active_and_recent == [(1, 1), (2, 2), (3, 3), (3, 1), (8, 2), (9, 4), (8, 4)]


@parametrize_example_query("cohort_retention")
def test_cohort_retention_fills_every_month_through_the_last(outcome):
    buyers_by_cohort = {}
    for segment, month, _, _, n_buyers, _ in sorted(outcome.rows):
        buyers_by_cohort.setdefault((segment, month.month), []).append(n_buyers)
    assert buyers_by_cohort == {
        ("A", 12): [1, 1, 0, 0, 0, 0, 0],
        ("A", 1): [1, 0, 0, 0, 0, 0],
        ("A", 2): [1, 1, 0, 0, 0],
        ("A", 3): [2, 0, 1, 0],
        ("A", 4): [1, 0, 1],
        ("A", 5): [2, 1],
        ("A", 6): [1],
        ("B", 6): [1],
    }
    assert ("A", date(2024, 3, 1), 2, 2, 1, 50.0) in outcome.rows


def test_threshold_changes_compare_with_previous_snapshot_at_five_decimals(
    spark, warehouse
):
    end_of_may = date(2024, 5, 31)
    thresholds = [
        (end_of_may, "skips", 1.0),
        (AS_OF, "skips", 2.0),
        (PREVIOUS_AS_OF, "noise", 5.0),
        (AS_OF, "noise", 5.000004),
    ]
    thresholds += [
        (end_of_may, "sign", 0.0),
        (PREVIOUS_AS_OF, "sign", -0.2),
        (AS_OF, "sign", 0.1),
    ]
    rows = [(day, rep, "A", threshold, 1, 1) for day, rep, threshold in thresholds]
    warehouse.thresholds.replace(create_df(spark, schemas.THRESHOLDS_SCHEMA, rows))
    changes_df = history.compute_threshold_changes(warehouse.thresholds).filter(
        "previous_date is not null"
    )
    assert_same_rows(
        changes_df.select(
            "previous_date",
            "rep_name",
            "threshold_change",
            "change_percent",
            "movement",
        ),
        [
            (end_of_may, "noise", None, None, "new"),
            (end_of_may, "sign", -0.2, None, "down"),
            (PREVIOUS_AS_OF, "skips", None, None, "new"),
            (PREVIOUS_AS_OF, "noise", 0.0, 0.0, "stable"),
            (PREVIOUS_AS_OF, "sign", 0.3, 150.0, "up"),
        ],
    )


# Reps and accounts


@parametrize_example_query("owner_seller_volume")
def test_aggregates_volume_by_owner_and_seller(outcome):
    assert_same_rows(
        outcome.rows,
        [
            ("rep_1", "rep_1", 6, 5, 1112.0, 75.0),
            ("rep_1", "rep_2", 2, 1, 900.0, 25.0),
            ("rep_2", "rep_2", 6, 4, 160.0, 100.0),
            ("unassigned", "rep_2", 1, 1, 999.0, 50.0),
            ("unassigned", "unassigned", 1, 1, 999.0, 50.0),
        ],
    )


def test_trend_rolling_and_prior_year_values_exclude_months_before_start(ask):
    days = ("2022-07-31 23:59", "2022-08-01", "2022-10-31", "2023-08-15")
    orders = [
        make_order(order_id, day, 1, 10**order_id) for order_id, day in enumerate(days)
    ]
    rows = ask(
        "rep_monthly_trend",
        sales_orders=orders + orders[-1:],
        customer_segments=listed("A"),
    )
    months = [row[2:] for row in sorted(rows)]
    assert len(months) == 23
    assert months[:4] == [
        (1, 1, 10.0, None, None),
        (0, 0, 0.0, None, None),
        (1, 1, 100.0, 110.0, None),
        (0, 0, 0.0, 100.0, None),
    ]
    assert months[11:13] == [(0, 0, 0.0, 0.0, None), (1, 1, 2000.0, 2000.0, 10.0)]


def test_account_group_resolves_to_root_unless_hierarchy_has_cycle(ask):
    contacts = [(1, None, None), (2, 1, None), (3, 2, None), (4, 5, None), (5, 4, None)]
    orders = [
        make_order(key, f"2024-06-{10 + key}", key, key) for key in (1, 2, 3, 3, 4, 9)
    ]
    assert_same_rows(
        ask("account_group_metrics", contacts=contacts, sales_orders=orders),
        [(1, 2, 17, 3, 9.0), (5, 1, 16, 1, 4.0), (9, 1, 11, 1, 9.0)],
    )


def test_report_uses_latest_non_empty_snapshot(ask):
    delisted = [*listed("A"), (2, 1, "", None, AS_OF)]
    assert (
        ask("report_date_bounds", customer_segments=delisted)[0][-1] == PREVIOUS_AS_OF
    )


@parametrize_example_query("portfolio_kpis_by_filter")
def test_portfolio_kpis_at_each_cube_level(outcome):
    cube = {row[:3]: row[3:] for row in outcome.rows}
    assert cube[None, None, None] == pytest.approx(
        (11, 10, 1000 / 11, 1, 100 / 11, 3, 4163.0)
    )
    assert cube["rep_1", None, None] == (5, 5, 100.0, 1, 20.0, 3, 2005.0)
    assert cube[None, None, "RM"] == (2, 2, 100.0, 0, 0.0, 1, 805.0)
    assert cube["unassigned", None, "inactive"] == (2, 1, 50.0, 0, 0.0, 0, 1998.0)
    assert cube["rep_1", "A", "RFM"] == (1, 1, 100.0, 1, 100.0, 1, 900.0)
    assert ("rep_2", "B", None) not in cube
