"""Test data: 21 synthetic orders covering all nine tiers, with hand-calculated expected results."""

from datetime import date, datetime

AS_OF = date(2024, 6, 30)
PREVIOUS_AS_OF = date(2024, 6, 15)


def make_order(
    order_id,
    timestamp,
    contact_id,
    amount,
    rep=None,
    currency=1,
    state="sale",
    company=1,
):
    ordered_at = datetime.fromisoformat(timestamp)
    return (
        order_id,
        ordered_at,
        contact_id,
        currency,
        amount,
        rep,
        state,
        company,
        ordered_at,
    )


TABLES = {
    "sales_orders": [
        make_order(
            1, "2024-06-30 10:00", 1, 500, rep=2
        ),  # Recency -1; the customer's rep takes precedence.
        make_order(
            2, "2024-05-01", 101, 50, rep=2, currency=2
        ),  # Rolls up; no FX rate, so converts to 400.
        make_order(3, "2024-06-29 10:00", 2, 100, rep=1),
        make_order(4, "2024-04-01", 2, 100, rep=1),
        make_order(
            5, "2024-06-29", 3, 50, rep=1, currency=3
        ),  # Converts to 800 at the latest valid rate.
        make_order(
            6, "2024-05-29 12:00", 4, 12.5, rep=1, currency=4
        ),  # At the recency limit; zero FX rate.
        make_order(7, "2024-05-29", 5, 40, rep=2),  # One day past the recency limit.
        make_order(8, "2024-03-01", 5, 30, rep=2),
        make_order(9, "2024-03-01", 6, 10, rep=2),
        make_order(10, "2024-02-01", 6, 10, rep=2),
        make_order(
            11, "2024-03-01", 7, 60, rep=2
        ),  # High spend for its rep, low for the segment.
        make_order(
            12, "2024-01-02", 8, 10, rep=2
        ),  # Exactly at the start of the window.
        make_order(
            13, "2024-01-01 23:59:59", 9, 999
        ),  # Just outside the window, with no rep.
        make_order(
            14, "2023-12-01", 9, 999, rep=2
        ),  # The rep on this older order must not be used.
        make_order(
            15, "2024-06-01", 10, 5, rep=1
        ),  # The only active customer in its segment.
        make_order(
            16, "2024-06-01", 12, 7, rep=1
        ),  # A valid fact row, but its segment has no policy.
        make_order(17, "2024-06-01", 13, 7, rep=1),
        make_order(18, "2024-06-01", 11, 7, rep=1, state="draft"),
        make_order(19, "2024-06-01", 11, 7, rep=1, company=7),
        make_order(20, "2024-07-01", 11, 7, rep=1),
        make_order(21, "2024-06-01", None, 7, rep=1),
    ],
    "contacts": [
        *[(contact_id, contact_id, 1) for contact_id in (1, 2, 10, 12)],
        *[(contact_id, contact_id, 2) for contact_id in (5, 6, 7, 8)],
        *[(contact_id, contact_id, None) for contact_id in (4, 9, 11)],
        (3, None, 1),
        (101, 1, 2),
    ],
    "customer_segments": [
        (customer_id, customer_id, f"customer {customer_id}", segment, date(2023, 1, 1))
        for customer_id, segment in enumerate("AAAAAAAAABCZ", start=1)
    ],
    "segment_policy": [("A", 180, 31, 0.6), ("B", 720, 181, 0.6), ("C", 548, 167, 0.6)],
    "reps": [(1, "rep_1"), (2, "rep_2")],
    "employees": [(1, 1), (2, 2)],
    "staff_contracts": [(1, "open", 7), (2, "close", 1)],
    "currencies": [(1, "GTQ"), (2, "USD")],
    "fx_rates": [
        (1, 1, date(2024, 6, 1), 8, 1),
        (2, 3, date(2024, 1, 1), 0.25, 1),
        (3, 3, date(2024, 6, 1), 0.5, 5),
        (4, 3, date(2024, 6, 20), 2, 7),
        (5, 3, date(2024, 7, 1), 4, 1),
        (6, 4, date(2024, 6, 1), 0, 1),
    ],
}

SCORE_COLUMNS = (
    "customer_id rep_name recency_days frequency monetary r_score f_score m_score tier"
)
EXPECTED_SCORES = [
    (1, "rep_1", -1, 2, 900.0, 5, 5, 5, "RFM"),
    (2, "rep_1", 0, 2, 200.0, 4, 5, 4, "RF"),
    (3, "rep_1", 1, 1, 800.0, 4, 2, 5, "RM"),
    (4, "rep_1", 31, 1, 100.0, 3, 2, 4, "R"),
    (5, "rep_2", 32, 2, 70.0, 2, 5, 3, "FM"),
    (6, "rep_2", 121, 2, 20.0, 1, 5, 2, "F"),
    (7, "rep_2", 121, 1, 60.0, 1, 2, 2, "M"),
    (8, "rep_2", 180, 1, 10.0, 1, 2, 1, "other"),
    (9, "unassigned", 180, 0, 0.0, 1, 1, 1, "inactive"),
    (10, "rep_1", 29, 1, 5.0, 1, 1, 1, "RM"),
    (11, "unassigned", 548, 0, 0.0, 1, 1, 1, "inactive"),
]
EXPECTED_PERCENTILES = [
    (1, 0.875, 0.8125, 1.0),
    (2, 0.75, 0.8125, 0.75),
    (3, 0.625, 0.3125, 0.875),
    (4, 0.5, 0.3125, 0.625),
    (5, 0.375, 0.8125, 0.5),
    (6, 0.1875, 0.8125, 0.25),
    (7, 0.1875, 0.3125, 0.375),
    (8, 0.0, 0.3125, 0.125),
    *[(customer_id, 0.0, 0.0, 0.0) for customer_id in (9, 10, 11)],
]
EXPECTED_THRESHOLDS = [
    (AS_OF, "rep_1", "A", 680.0, 4, 2),
    (AS_OF, "rep_2", "A", 52.0, 4, 2),
    (AS_OF, "rep_1", "B", 5.0, 1, 1),
]
EXPECTED_MOVEMENTS = [
    (1, "M", "up"),
    (2, "other", "up"),
    (3, "inactive", "up"),
    (4, "R", "stable"),
    (5, "RFM", "down"),
    (6, "F", "stable"),
    (7, "M", "stable"),
    (8, "other", "stable"),
    (9, "M", "down"),
    (10, "RM", "stable"),
    (11, "inactive", "stable"),
]
