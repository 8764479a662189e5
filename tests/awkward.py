"""Synthetic edge-case extracts with ties, boundary values, nulls, duplicates, cycles and skew."""

import json
import random
from datetime import date, datetime, timedelta

END_TIMESTAMP = datetime(2024, 6, 30)
SEGMENT_POLICY_ROWS = [
    ("wholesale", 180, 31, 0.6),
    ("trades", 548, 167, 0.5),
    ("projects", 720, 181, 0.75),
    ("", 30, 45, 0.0),
    ("lonely", 720, 0, 1.0),
    ("nobody", 90, 10, 0.6),
]
# Customer ids include zero, negatives and both ends of the 64-bit range.
COMPANY_CONTACT_IDS = [*range(-3, 90), 2**63 - 1, -(2**63)]
PERSON_CONTACT_IDS = range(100, 160)
CHAINED_CONTACT_IDS = range(200, 240)
BUSY_CONTACT, BUSY_PARENT = 1, 2
REP_NAMES = [
    "Ana",
    "Ana",
    "ana",
    "Ana ",
    "Zoë",
    "Zoë",
    "a/b=%41#'",
    "",
    None,
    "unassigned",
]
MARKET_SEGMENTS = ["AUTOMOBILE", "BUILDING", "building", None]
BOUNDARY_DAY_OFFSETS = [
    -1,
    0,
    1,
    15,
    30,
    31,
    32,
    90,
    91,
    167,
    168,
    180,
    181,
    182,
    365,
    366,
    548,
    549,
    720,
    721,
]
CUSTOMER_NAMES = ["Acme", "", None, ' "quoted",\ttabbed\nand broken ', "鋼鉄 🛠"]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    orders = _generate_orders(rng)
    return {
        "sales_orders": orders,
        "order_feed": _generate_order_feed(rng, orders),
        "contacts": _generate_contacts(rng),
        "customer_segments": _generate_customer_segments(rng),
        "segment_policy": SEGMENT_POLICY_ROWS,
        "reps": list(
            enumerate([*REP_NAMES, "￮ last in UTF-16", "🙂 last by code point"])
        ),
        "employees": [
            (key, rng.choice([key % 13, key % 13, None])) for key in range(26)
        ],
        "staff_contracts": [
            (
                rng.choice([*range(28), None]),
                rng.choice(["open", "open", "close", "Open", None]),
                rng.choice([1, 5, 7, 9, None]),
            )
            for _ in range(90)
        ],
        "currencies": [(1, "USD"), (7, "GTQ"), (2, "GTQ"), (3, "EUR"), (0, "gtq")],
        "fx_rates": [
            (
                rate_id,
                rng.choice([2, 2, 3, 3, 4, 7, None]),
                END_TIMESTAMP.date()
                - timedelta(rng.choice([-1, 0, 15, 30, 100, 400, 900])),
                rng.choice([7.75, 7.8125, 0.91, 1 / 3, 2.0, 0.0, None]),
                rng.choice([1, 1, 5, 7, None]),
            )
            for rate_id in rng.sample(range(200), 60)
        ],
        "orders": _generate_simple_orders(rng),
        "customer": [
            (key, rng.choice([1, 2, None]), rng.choice(MARKET_SEGMENTS))
            for key in range(60)
        ],
    }


def _random_timestamp(rng: random.Random, end: datetime = END_TIMESTAMP) -> datetime:
    days = rng.choice(
        [rng.choice(BOUNDARY_DAY_OFFSETS), rng.randrange(200), rng.randrange(1000)]
    )
    micros = rng.choice([0, 0, 1, 10 * 3600 * 10**6, 86400 * 10**6 - 1])
    return end - timedelta(days) + timedelta(microseconds=micros)


def _random_amount(rng: random.Random) -> float | None:
    return rng.choice(
        [
            100.0,
            100.0,
            0.5,
            0.1,
            0.2,
            0.00005,
            0.0,
            -0.3,
            -250.5,
            None,
            1e6,
            rng.uniform(1, 900),
        ]
    )


def _random_contact_id(rng: random.Random) -> int | None:
    id_pools = [
        [BUSY_CONTACT],
        COMPANY_CONTACT_IDS,
        COMPANY_CONTACT_IDS,
        PERSON_CONTACT_IDS,
        [*CHAINED_CONTACT_IDS[:5], 301, 304, 998, 999, None],
    ]
    return rng.choice(rng.choice(id_pools))


def _generate_orders(rng: random.Random) -> list[tuple]:
    rows = []
    for order_id in [*rng.sample(range(-50, 5000), 1100), 2**63 - 1, -(2**63)]:
        order_ts = _random_timestamp(rng)
        rows.append(
            (
                order_id,
                None if rng.random() < 0.02 else order_ts,
                _random_contact_id(rng),
                rng.choice([2, 2, 2, 2, 1, 3, 4, 7, 99, None]),
                _random_amount(rng),
                rng.choice([*range(13), None]),
                rng.choice(["sale", "done"] * 8 + ["draft", "SALE", "sale ", None]),
                rng.choice([1, 5] * 6 + [7, 9]),
                order_ts + timedelta(rng.choice([0, 0, 1, 1.00001, 40, -2])),
            )
        )
    hot_key_row = (
        7000,
        END_TIMESTAMP - timedelta(40),
        5,
        2,
        0.1,
        0,
        "sale",
        1,
        END_TIMESTAMP,
    )
    rows += rng.sample(rows, 60) + [hot_key_row] * 500
    rng.shuffle(rows)
    return rows


def _generate_contacts(rng: random.Random) -> list[tuple]:
    parents = {
        company_id: rng.choice([company_id, company_id, None])
        for company_id in COMPANY_CONTACT_IDS
        if company_id % 11
    }
    parents |= {
        person_id: rng.choice([BUSY_PARENT, rng.choice(COMPANY_CONTACT_IDS)])
        for person_id in PERSON_CONTACT_IDS
    }
    parents |= {contact_id: contact_id + 1 for contact_id in CHAINED_CONTACT_IDS}
    parents |= {301: 302, 302: 303, 303: 301, 304: 301, 305: 306, 306: 305}
    return [
        (contact_id, parent_id, rng.choice([rng.randrange(13), 0, None]))
        for contact_id, parent_id in parents.items()
    ]


def _generate_customer_segments(rng: random.Random) -> list[tuple]:
    segments = ["wholesale", "trades", "projects"] * 5 + [
        "",
        "",
        "Trades",
        "export",
        None,
    ]
    dates = [date(2022, 1, 3)] * 5 + [
        date(2024, 3, 31),
        date(2024, 6, 16),
        date(2024, 7, 1),
    ]
    customer_ids = [
        *COMPANY_CONTACT_IDS,
        *rng.choices(COMPANY_CONTACT_IDS, k=50),
        *[7] * 40,
        201,
        302,
        999,
        None,
        None,
    ]
    rng.shuffle(customer_ids)
    rows = [
        (
            entry_id,
            customer_id,
            rng.choice(CUSTOMER_NAMES),
            rng.choice(segments),
            rng.choice(dates),
        )
        for entry_id, customer_id in enumerate(customer_ids)
    ]
    fixed_segments = [
        (BUSY_CONTACT, "trades"),
        (BUSY_PARENT, "wholesale"),
        (5, "trades"),
        (3, "lonely"),
    ]
    return rows + [
        (900 + key, key, "Acme", segment, dates[0]) for key, segment in fixed_segments
    ]


def _generate_order_feed(rng: random.Random, orders: list[tuple]) -> list[tuple]:
    def encode_foreign_key(key: int | None):
        if key is None:
            return rng.choice([False, None, [], "7", [None, "nameless"], 1.5])
        return rng.choice([key, [key], [key, rng.choice(CUSTOMER_NAMES)], [key, 5]])

    rows = []
    for feed_id in range(400):
        order_ts = _random_timestamp(rng).replace(microsecond=0)
        utc_offset = rng.choice(["Z", "-06:00", "+05:30", "-00:30"])
        record = {
            "id": rng.choice([rng.choice(orders)[0], rng.randrange(8000, 8040)]),
            "date_order": rng.choice(
                [str(order_ts), order_ts.isoformat() + utc_offset]
            ),
            "partner_id": encode_foreign_key(_random_contact_id(rng)),
            "currency_id": encode_foreign_key(rng.choice([2, 2, 3, 99, None])),
            "amount_untaxed": rng.choice([_random_amount(rng), 40, False]),
            "user_id": encode_foreign_key(rng.choice([*range(13), None])),
            "state": rng.choice(["sale", "done", "sale", "cancel", False, 3]),
            "company_id": encode_foreign_key(rng.choice([1, 1, 5, 5, 9, None])),
        }
        # Some records are corrupted on purpose.
        invalid_fields = [
            {"id": "7"},
            {"id": 7.0},
            {"date_order": "31/05/2024"},
            {"amount_untaxed": "1"},
        ]
        text = json.dumps(
            record | rng.choice([{}] * 40 + invalid_fields),
            ensure_ascii=rng.random() < 0.5,
        )
        payload = rng.choice(
            [text] * 40 + [text[:-9], text + "}", f"[{text}]", "", None]
        )
        rows.append((feed_id, datetime(2024, 7, rng.randrange(11, 25)), payload))
    rows += rng.sample(rows, 40) + rows[:1] * 150
    rng.shuffle(rows)
    return rows


def _generate_simple_orders(rng: random.Random) -> list[tuple]:
    return [
        (
            key,
            rng.choice([*range(50), 0, 0, 0, 99, None]),
            rng.choice(["F", "O", "F", "O", "P", None]),
            rng.choice([_random_amount(rng)] * 9 + [float("nan"), float("inf")]),
            rng.choice([_random_timestamp(rng, datetime(2001, 8, 1))] * 20 + [None]),
        )
        for key in range(300)
    ]
