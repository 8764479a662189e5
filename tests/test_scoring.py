from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests import worked_example as worked
from tests.support import (
    assert_same_rows,
    at_scale,
    create_df,
    get_query_plan,
    rows_of,
    write_extracts,
)
from tests.worked_example import AS_OF, PREVIOUS_AS_OF, make_order
from tierwise import Extracts, Rules, ScoringPlan
from tierwise.operators import joins
from tierwise.operators.scores import with_metric_percentiles
from tierwise.plans.audit import audit_warehouse
from tierwise.plans.backfill import backfill, run_backfill_passes, get_semimonthly_dates
from tierwise.plans.scoring import LedgerPlan
from tierwise.plans.scoring_run import ScoringRun, run_scoring
from tierwise.plans.settings import get_settings_table, load_settings
from tierwise.sources.schemas import EXTRACT_SCHEMAS

SCORE_COLUMNS = worked.SCORE_COLUMNS.split()


def override_tables(extracts: Extracts, **tables) -> Extracts:
    dfs = {
        name: create_df(extracts.spark, EXTRACT_SCHEMAS[name], rows)
        for name, rows in tables.items()
    }
    return extracts.replacing(**dfs)


def test_run_publishes_worked_example(spark, example, warehouse):
    for _ in range(2):
        assert dict(rows_of(run_scoring(example, warehouse, AS_OF))) == {
            "segments": 12,
            "active_reps": 1,
            "raw_orders": 18,
            "segmented_orders": 16,
            "rfm_snapshots": 11,
            "order_facts": 16,
            "rep_thresholds": 3,
        }
    assert_same_rows(
        warehouse.snapshots.read().select(*SCORE_COLUMNS), worked.EXPECTED_SCORES
    )
    assert_same_rows(warehouse.thresholds.read(), worked.EXPECTED_THRESHOLDS)
    amounts = dict(rows_of(warehouse.order_facts.read().select("order_id", "amount")))
    assert sorted(amounts) == list(range(1, 17))
    assert (amounts[2], amounts[5], amounts[6]) == (400, 800, 100)

    def read_summary(name):
        return spark.read.parquet(warehouse.path(f"run_summaries/{name}"))

    assert rows_of(read_summary("rep_coverage")) == [(2, 10, 1, 12, AS_OF)]
    expected_counts = {
        "segment_profile": 8,
        "segment_summary": 3,
        "segment_tier_shares": 11,
        "global_summary": 9,
    }
    assert {
        name: read_summary(name).count() for name in expected_counts
    } == expected_counts


def test_percentiles_match_worked_example(example):
    ranked_df = with_metric_percentiles(ScoringPlan(example, AS_OF).stored_metrics)
    assert_same_rows(
        ranked_df.select("customer_id", "r_pct", "f_pct", "m_pct"),
        worked.EXPECTED_PERCENTILES,
    )


@pytest.mark.parametrize("repeats_add_money, spend", [(True, 30.0), (False, 10.0)])
def test_duplicate_rows_do_not_increase_frequency(example, repeats_add_money, spend):
    extracts = override_tables(
        example, sales_orders=[make_order(1, "2024-06-01", 1, 10)] * 3
    )
    plan = ScoringPlan(extracts, AS_OF, Rules(repeats_add_money=repeats_add_money))
    assert rows_of(plan.metrics.filter("active").select("frequency", "monetary")) == [
        (1, spend)
    ]
    assert plan.order_facts.groupBy().sum("amount").first()[0] == spend


def test_rep_assignment_breaks_ties_by_lowest_order_id(example):
    tied_orders = [
        make_order(8, "2024-06-01", 4, 1, rep=1),
        make_order(-5, "2024-06-01", 4, 1, rep=2),
    ]
    reps_df = ScoringPlan(
        override_tables(example, sales_orders=tied_orders), AS_OF
    ).customer_reps
    actual_df = reps_df.filter("customer_id = 4").select("rep_name", "rep_source")
    assert rows_of(actual_df) == [("rep_2", "last_order")]


@pytest.mark.parametrize("missing, amount", [("currencies", 100.0), ("fx_rates", 50.0)])
def test_missing_fx_rates_default_to_one(example, missing, amount):
    facts_df = ScoringPlan(override_tables(example, **{missing: []}), AS_OF).order_facts
    assert facts_df.filter("order_id = 5").first().amount == amount


def test_rules_configure_states_companies_and_currency(example):
    rules = Rules(confirmed_states=("draft",), selling_companies=(1,), currency="USD")
    facts_df = ScoringPlan(example, AS_OF, rules).order_facts
    assert rows_of(facts_df.select("order_id", "amount")) == [(18, 7 / 8)]


def test_all_customers_are_inactive_without_orders(example):
    scored_df = ScoringPlan(override_tables(example, sales_orders=[]), AS_OF).scored
    assert rows_of(scored_df.groupBy("tier", "r_score").count()) == [
        ("inactive", 1, 11)
    ]


def test_order_scan_uses_predicate_pushdown_and_column_pruning(example, capsys):
    query_plan = get_query_plan(ScoringPlan(example, AS_OF).metrics, capsys)
    assert "In(state" in query_plan and "In(company_id" in query_plan
    assert (
        "GreaterThanOrEqual(ordered_at" in query_plan
        and "LessThan(ordered_at" in query_plan
    )
    assert "recorded_at" not in query_plan and "customer_name" not in query_plan
    assert not any(
        slow_operator in query_plan
        for slow_operator in ("Python", "NestedLoop", "Cartesian", "Window")
    )


def test_skewed_contact_key_adds_no_scan_or_shuffle(spark, data_dir, capsys):
    def get_plan_stats() -> list[int]:
        plan = ScoringPlan(Extracts(spark, data_dir / "sf0.01"), AS_OF)
        query_plan = get_query_plan(plan.order_facts, capsys)
        source_files = (
            "sales_orders.parquet",
            "contacts.parquet",
            "customer_segments.parquet",
        )
        return [
            plan.busy_contacts.is_hot is not None,
            *map(query_plan.count, (*source_files, "hashpartitioning")),
        ]

    with at_scale(spark), patch.object(joins, "HOT_KEY_ROWS", 10**6):
        _, *baseline_counts = get_plan_stats()
    with at_scale(spark), patch.object(joins, "HOT_KEY_ROWS", 1_000):
        assert get_plan_stats() == [True, *baseline_counts] and baseline_counts[0] == 1


def test_run_reuses_single_materialized_order_scan(spark, tmp_path, warehouse):
    input_dir = write_extracts(tmp_path / "input", **worked.TABLES)
    plan = LedgerPlan(Extracts(spark, input_dir), AS_OF)
    plan.prepare("ledger")
    write_extracts(tmp_path / "input", **worked.TABLES | {"sales_orders": []})
    counts = dict(rows_of(ScoringRun(plan, warehouse).complete()))
    assert (counts["raw_orders"], counts["order_facts"]) == (18, 16)
    assert_same_rows(
        warehouse.snapshots.read().select(*SCORE_COLUMNS), worked.EXPECTED_SCORES
    )


def test_single_date_totals_are_shuffled_once(example, large_scale, capsys):
    query_plan = get_query_plan(LedgerPlan(example, AS_OF).metrics, capsys)
    assert (
        query_plan.count("hashpartitioning") == 2
    )  # One per join side: totals and segment list.


def test_run_reads_segment_list_from_materialized_listing(example, capsys):
    segment_list_df = LedgerPlan(example, AS_OF).listed
    assert "hashpartitioning" not in get_query_plan(segment_list_df, capsys)
    assert_same_rows(segment_list_df, rows_of(ScoringPlan(example, AS_OF).listed))


def test_scoring_never_shuffles_customers_by_segment(example, large_scale, capsys):
    assert "hashpartitioning" not in get_query_plan(
        ScoringPlan(example, AS_OF).snapshot, capsys
    )


@pytest.mark.parametrize("table", ["sales_orders", "staff_contracts"])
def test_corrupt_source_publishes_nothing(spark, tmp_path, warehouse, table):
    input_dir = write_extracts(tmp_path / "input", **worked.TABLES)
    # Corrupt the file's first data page but leave its footer readable.
    corrupt_file = Path(input_dir, f"{table}.parquet")
    content = corrupt_file.read_bytes()
    corrupt_file.write_bytes(content[:4] + bytes(40) + content[44:])
    with pytest.raises((PySparkException, Py4JJavaError)):
        run_scoring(Extracts(spark, input_dir), warehouse, AS_OF)
    assert not list(Path(warehouse.root).rglob("*.parquet"))


def test_snapshot_is_visible_only_after_facts_and_thresholds_are_written(
    example, warehouse
):
    ScoringRun(ScoringPlan(example, PREVIOUS_AS_OF), warehouse).publish()
    previous_rows = rows_of(warehouse.snapshots.read())
    for table in ScoringRun(ScoringPlan(example, AS_OF), warehouse).table_writes():
        assert_same_rows(warehouse.snapshots.read(), previous_rows)
        if table == "rep_thresholds":
            break

    ScoringRun(ScoringPlan(example, AS_OF), warehouse).publish()
    snapshots = warehouse.snapshots
    assert_same_rows(snapshots.read_partitions([PREVIOUS_AS_OF]), previous_rows)
    assert_same_rows(
        snapshots.read_partitions([AS_OF]).select(*SCORE_COLUMNS),
        worked.EXPECTED_SCORES,
    )
    assert_same_rows(
        warehouse.thresholds.read_partitions([AS_OF]), worked.EXPECTED_THRESHOLDS
    )


def test_rerun_overwrites_tables_and_summaries_for_its_date(spark, example, warehouse):
    def get_snapshot_dates(summary_name: str) -> set:
        summary_df = spark.read.parquet(warehouse.path(f"run_summaries/{summary_name}"))
        return {day for day, in rows_of(summary_df.select("snapshot_date"))}

    for day in (PREVIOUS_AS_OF, AS_OF):
        run_scoring(
            override_tables(example, sales_orders=worked.TABLES["sales_orders"][5:]),
            warehouse,
            day,
        )
    invalid_entry = (1, None, "who?", "A", PREVIOUS_AS_OF)
    run_scoring(
        override_tables(example, customer_segments=[invalid_entry]),
        warehouse,
        PREVIOUS_AS_OF,
    )
    assert warehouse.snapshots.dates() == warehouse.thresholds.dates() == [AS_OF]
    assert (
        get_snapshot_dates("segment_profile")
        == get_snapshot_dates("segment_tier_shares")
        == {AS_OF}
    )
    assert warehouse.order_facts.read().isEmpty()
    assert rows_of(
        spark.read.parquet(warehouse.path("quarantine/segment_entries"))
    ) == [invalid_entry]

    run_scoring(example, warehouse, AS_OF)
    assert_same_rows(
        warehouse.snapshots.read().select(*SCORE_COLUMNS), worked.EXPECTED_SCORES
    )
    coverage_df = spark.read.parquet(warehouse.path("run_summaries/rep_coverage"))
    assert_same_rows(coverage_df, [(0, 0, 0, 0, PREVIOUS_AS_OF), (2, 10, 1, 12, AS_OF)])


def test_settings_are_persisted_and_reproduce_snapshot(spark, example, warehouse):
    rules = Rules(
        selling_companies=(1, 5, 7), spend_quantile=0.9, repeats_add_money=False
    )
    policy_df = create_df(
        spark,
        EXTRACT_SCHEMAS["segment_policy"],
        [("A", 100, 1, 0.25), ("unused", 200, 5, 0.5)],
    )
    run_scoring(example, warehouse, AS_OF, rules, policy_df)
    run_settings = (200, 0.9, "GTQ", "sale,done", "1,5,7", "1,5,7")
    assert_same_rows(
        get_settings_table(warehouse).read(),
        [
            (AS_OF, "A", 100, 1, 0.25, 75.0, *run_settings, 9, 5, False),
            (AS_OF, "unused", 200, 5, 0.5, 50.0, *run_settings, 0, 0, False),
        ],
    )
    loaded_rules, loaded_policy_df = load_settings(warehouse, AS_OF)
    reproduced_plan = ScoringPlan(
        example.replacing(segment_policy=loaded_policy_df), AS_OF, loaded_rules
    )
    assert loaded_rules == rules
    assert_same_rows(
        warehouse.snapshots.conform(reproduced_plan.snapshot),
        rows_of(warehouse.snapshots.read()),
    )
    with pytest.raises(ValueError, match="no settings of 2024-06-15"):
        load_settings(warehouse, PREVIOUS_AS_OF)


def test_audit_reports_inconsistencies_after_interrupted_rerun(
    spark, example, warehouse
):
    ScoringRun(ScoringPlan(example, AS_OF), warehouse).publish()
    assert {row[1:] for row in rows_of(audit_warehouse(warehouse))} == {(11, 0), (3, 0)}

    remaining_orders = [
        row for row in worked.TABLES["sales_orders"] if row[0] not in (3, 15)
    ]
    rerun_plan = LedgerPlan(
        override_tables(example, sales_orders=remaining_orders), AS_OF
    )
    for table in ScoringRun(rerun_plan, warehouse).table_writes():
        if table == "rep_thresholds":
            break
    assert (
        sum(failure_count for *_, failure_count in rows_of(audit_warehouse(warehouse)))
        == 10
    )
    assert_same_rows(
        spark.read.parquet(warehouse.path("audit/failures")).drop("rep_name"),
        [
            (2, "recency_days", 0.0, 90.0, None),
            (2, "frequency", 2.0, 1.0, None),
            (2, "monetary", 200.0, 100.0, None),
            (10, "recency_days", 29.0, 720.0, None),
            (10, "frequency", 1.0, 0.0, None),
            (10, "monetary", 5.0, 0.0, None),
            (None, "threshold", 660.0, 680.0, "A"),
            (None, "threshold", None, 5.0, "B"),
            (None, "n_active", None, 1.0, "B"),
            (None, "n_at_or_above", None, 1.0, "B"),
        ],
    )


def test_resumed_backfill_skips_completed_dates(example, warehouse):
    before_first_entry = date(2022, 12, 31)
    dates = [AS_OF, before_first_entry, PREVIOUS_AS_OF, AS_OF]
    interrupted_backfill = run_backfill_passes(
        example, warehouse, dates, dates_per_pass=2
    )
    assert next(interrupted_backfill) == [before_first_entry, PREVIOUS_AS_OF]
    existing_files = set(warehouse.snapshots.read().inputFiles())

    assert list(run_backfill_passes(example, warehouse, dates)) == [[AS_OF]]
    history_df = backfill(example, warehouse, dates)
    assert existing_files < set(history_df.inputFiles())
    assert_same_rows(
        history_df.groupBy("snapshot_date").count(), [(PREVIOUS_AS_OF, 11), (AS_OF, 11)]
    )


def test_semimonthly_dates_handle_leap_years():
    days = get_semimonthly_dates(date(2024, 1, 16), date(2024, 3, 15))
    assert [(day.month, day.day) for day in days] == [
        (1, 31),
        (2, 15),
        (2, 29),
        (3, 15),
    ]
