from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.support import assert_same_rows, create_df, rows_of
from tests.worked_example import AS_OF, EXPECTED_MOVEMENTS, PREVIOUS_AS_OF
from tierwise import Extracts, ScoringPlan, Warehouse
from tierwise.operators import portfolio
from tierwise.plans.report import (
    ReportPlan,
    Selection,
    export_rep_lists,
    process_report_requests,
    write_report,
)
from tierwise.plans.scoring_run import ScoringRun
from tierwise.sources import schemas


@pytest.fixture(scope="module")
def published(spark, example_dir) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    ScoringRun(
        ScoringPlan(Extracts(spark, example_dir), [PREVIOUS_AS_OF, AS_OF]), warehouse
    ).publish()
    return warehouse


def read_report_table(warehouse, name) -> list[dict]:
    return pq.read_table(warehouse.path(f"report/{name}")).to_pylist()


def write_tier_snapshots(warehouse, rows):
    """Write the snapshots table from (date, customer, tier, rep) tuples."""
    placeholders = ("A", 9, True, 0, 1, 1, 1, 1, 1)
    snapshot_rows = [
        (day, customer_id, "", rep, True, *placeholders, tier)
        for day, customer_id, tier, rep in rows
    ]
    warehouse.create()
    warehouse.snapshots.replace(
        create_df(warehouse.spark, schemas.SNAPSHOTS_SCHEMA, snapshot_rows)
    )


def test_tier_movement_matches_worked_example(published):
    movement_df = ReportPlan(published, Selection(AS_OF)).movement
    assert_same_rows(
        movement_df.select("customer_id", "tier_prev", "movement"), EXPECTED_MOVEMENTS
    )


def test_period_filter_changes_metrics_but_not_tiers(published):
    report_filter = Selection(AS_OF, period_from=date(2024, 5, 1))
    headline_df = write_report(published, report_filter)
    assert rows_of(headline_df) == [(11, 6, "55%", 1, "9.1%", 3, 1945.0, "Q1,945")]

    customers = read_report_table(published, "customer_list")
    assert [row["customer_id"] for row in customers] == [
        1,
        3,
        2,
        5,
        10,
        4,
        6,
        7,
        8,
        9,
        11,
    ]
    assert {row["period_recency"] for row in customers if not row["period_orders"]} == {
        212
    }
    assert read_report_table(published, "segment_tiers") == []
    assert read_report_table(published, "date_bounds")[0]["first_date"] == date(
        2023, 12, 1
    )
    description = tuple(read_report_table(published, "description")[0].values())
    assert description == (
        AS_OF,
        date(2024, 5, 1),
        AS_OF,
        None,
        None,
        None,
        "All customers",
    )


def test_report_filtered_by_rep(published):
    report_filter = Selection(
        AS_OF, rep="rep_1", segments=["A", "B"], tiers=["RM", "R"]
    )
    write_report(published, report_filter, headings={"volume_text": "Volume"})
    customers = read_report_table(published, "customer_list")
    assert [row["Volume"] for row in customers] == ["Q800", "Q5", "Q100"]
    assert "rep_name" not in customers[0]
    breakdown = [
        tuple(row.values()) for row in read_report_table(published, "segment_tiers")
    ]
    assert breakdown == [("A", "RM", 3, 1), ("A", "R", 5, 1), ("B", "RM", 3, 1)]
    assert len(read_report_table(published, "filter_options")) == 1 + 3 + 9


def test_rejects_unknown_tier():
    with pytest.raises(ValueError, match="unknown tiers"):
        Selection(AS_OF, tiers=["rfm"])


def test_request_periods_are_clamped_to_order_date_range_or_rejected(published):
    first_order_date = date(2023, 12, 1)
    new_year = date(2024, 1, 1)
    today = date(2025, 3, 1)
    requests = {
        1: {
            "period_to": new_year
        },  # The default start (one year ago) is after this end date.
        2: {
            "period_from": date.min,
            "period_to": date.max,
            "rep": "rep_2",
            "segments": ["A", "B"],
        },
        3: {"period_from": AS_OF, "tiers": ["RFM", "F"]},
        4: {"period_from": AS_OF, "period_to": PREVIOUS_AS_OF},
        5: {"period_to": date(2023, 11, 30)},
        6: {"period_from": date(2024, 7, 1), "period_to": PREVIOUS_AS_OF},
    }
    assert_same_rows(
        process_report_requests(published, today, requests).drop("snapshot_date"),
        [
            (
                1,
                "stored",
                first_order_date,
                new_year,
                None,
                None,
                None,
                "All customers",
                11,
                1,
                1998.0,
            ),
            (
                2,
                "stored",
                first_order_date,
                AS_OF,
                "rep_2",
                "A,B",
                None,
                "rep_2 · A · B",
                4,
                4,
                160.0,
            ),
            (
                3,
                "stored",
                AS_OF,
                AS_OF,
                None,
                None,
                "RFM,F",
                "All customers",
                2,
                1,
                500.0,
            ),
            (4, "inverted", *[None] * 9),
            (5, "outside", *[None] * 9),
            (6, "outside", *[None] * 9),
        ],
    )
    assert {path.name for path in Path(published.path("reports")).iterdir()} == {
        "1",
        "2",
        "3",
    }
    with pytest.raises(ValueError, match="after it ends"):
        write_report(published, Selection(AS_OF, **requests[4]))


def test_filter_without_matches_reports_zeros(published):
    headline_df = write_report(published, Selection(AS_OF, rep="nobody"))
    assert rows_of(headline_df) == [(0, 0, "", 0, "", 0, 0.0, "Q0")]


def test_default_period_is_not_inverted_for_stale_data(published):
    bounds = ReportPlan(published, Selection(today=date(2030, 1, 1))).bounds.first()
    assert bounds.period_from == bounds.period_to == AS_OF


def test_period_reads_only_overlapping_quarter_partitions(published):
    facts_df = published.facts_between(date(2024, 3, 31), date(2024, 3, 31))
    timestamps = [timestamp for timestamp, in rows_of(facts_df.select("ordered_at"))]
    assert (min(timestamps).date(), max(timestamps)) == (
        date(2024, 1, 1),
        datetime(2024, 3, 1),
    )


def test_previous_snapshot_date_is_global_not_per_customer(warehouse):
    may = date(2024, 5, 31)
    gap_rows = [(may, 1, "R"), (AS_OF, 1, "R")]
    lateral_move_rows = [(PREVIOUS_AS_OF, 2, "RF"), (AS_OF, 2, "FM")]
    removed_rows = [(PREVIOUS_AS_OF, 3, "R")]
    write_tier_snapshots(
        warehouse,
        [(*row, "Ana") for row in gap_rows + lateral_move_rows + removed_rows],
    )
    movement_df = ReportPlan(warehouse, Selection(AS_OF)).movement
    assert_same_rows(
        movement_df.select("customer_id", "movement"), [(1, "new"), (2, "stable")]
    )
    assert portfolio.count_movements(movement_df.filter("customer_id = 1")).isEmpty()


def test_export_partitions_by_exact_rep_name_and_overwrites_previous_export(warehouse):
    names = [name for name in awkward.REP_NAMES if name is not None] + ["..", "x" * 500]
    write_tier_snapshots(
        warehouse, [(AS_OF, -index, "R", name) for index, name in enumerate(names)]
    )
    rep_lists_df = export_rep_lists(warehouse, Selection(AS_OF))
    assert sorted(name for name, in rows_of(rep_lists_df.select("rep_name"))) == sorted(
        names
    )

    root = Path(warehouse.path("rep_lists"))
    partition_dirs = list(root.glob("rep=*"))
    assert len({partition_dir.name.lower() for partition_dir in partition_dirs}) == len(
        set(names)
    )
    for partition_dir in partition_dirs:
        positions = pq.read_table(partition_dir)["list_position"].to_pylist()
        assert positions == list(range(1, len(positions) + 1))

    export_rep_lists(warehouse, Selection(AS_OF, rep="Ana"))
    assert len(list(root.glob("rep=*"))) == 1
