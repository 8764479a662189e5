import random
from datetime import date

import pytest

from tests.support import assert_same_rows, rows_of, create_materialized_df
from tierwise.plans.spells import SpellHistory, build_spells

SCHEMA = "snapshot_date date, customer_id bigint, segment string, tier string"
DATES = [date(2024, month, 15) for month in range(1, 5)]


def generate_history(seed: int, dates) -> list[tuple]:
    rng = random.Random(seed)
    keys = [
        (day, customer_id)
        for day in dates
        for customer_id in range(40)
        if rng.random() < 0.8
    ]
    return [(*key, rng.choice("AAAB"), rng.choice("RRF")) for key in keys]


def rebuild_spells(history: SpellHistory, snapshots_df) -> list[tuple]:
    return rows_of(build_spells(snapshots_df, DATES).select(*history.read().columns))


def test_spell_closes_when_customer_is_missing_from_snapshot(spark, warehouse):
    history = SpellHistory(warehouse)
    history.rebuild(
        create_materialized_df(
            spark, SCHEMA, [(DATES[i], 1, "A", "R") for i in (0, 1, 3)]
        ),
        DATES,
    )
    expected = [
        (1, DATES[0], DATES[2], "A", "R", 2, False),
        (1, DATES[3], None, "A", "R", 1, True),
    ]
    assert_same_rows(history.read(), expected)


def test_incremental_updates_match_full_rebuild(spark, warehouse):
    snapshots_df = create_materialized_df(spark, SCHEMA, generate_history(1, DATES))
    history = SpellHistory(warehouse)
    for day in DATES:
        history.add(snapshots_df, day)
    assert_same_rows(history.read(), rebuild_spells(history, snapshots_df))


def test_only_latest_date_can_be_reprocessed(spark, warehouse):
    earlier_rows = generate_history(1, DATES[:-1])
    history = SpellHistory(warehouse)
    history.rebuild(
        create_materialized_df(
            spark, SCHEMA, earlier_rows + generate_history(2, DATES[-1:])
        ),
        DATES,
    )

    corrected_df = create_materialized_df(
        spark, SCHEMA, earlier_rows + generate_history(3, DATES[-1:])
    )
    history.add(corrected_df, DATES[-1])
    assert_same_rows(history.read(), rebuild_spells(history, corrected_df))
    with pytest.raises(ValueError, match="already reach"):
        history.add(corrected_df, DATES[0])
