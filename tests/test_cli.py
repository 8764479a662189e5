from datetime import date
from pathlib import Path

import pytest

from tests.support import assert_same_rows, fetch_sql_rows
from tierwise.analytics.approximate import estimate_buyers_per_period
from tierwise.cli import main
from tierwise.queries.catalogue import QUERIES


@pytest.fixture
def run(spark, example_dir, warehouse, capsys):
    def run_command(command: str, *extra_args: str) -> str:
        placeholders = {
            "INPUT": ["--input", example_dir],
            "STORE": ["--warehouse", warehouse.root],
        }
        main(
            [
                arg
                for token in command.split()
                for arg in placeholders.get(token, [token])
            ]
            + list(extra_args)
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_scoring_history_and_report_commands(run):
    assert "|2024-06-15|11|" in run("backfill 2024-05-31 2024-06-15 INPUT STORE")
    run("spells STORE")
    assert "|rfm_snapshots|11|" in run("score --as-of 2024-06-30 INPUT STORE")
    assert "|monetary|11|0|" in run("check STORE")
    assert "|2024-06-30|A|180|31|0.6|" in run("settings STORE")
    assert "|1|2024-06-30|NULL|A|RFM|1|true|" in run("spells STORE")
    assert "|Q1,945|" in run("report --as-of 2024-06-30 --period-from 2024-05-01 STORE")
    assert "|customer10|rep_1|" in run("export --as-of 2024-06-30 --segments B STORE")
    assert "|reports|rfm_snapshots|" in run("register reports STORE")
    assert "tier_after" in run("rescore --as-of 2024-06-30 INPUT STORE")


def test_loads_rules_from_file(run, tmp_path):
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text('confirmed_states = ["draft"]')
    assert "|raw_orders|1|" in run(
        "score --as-of 2024-06-30 INPUT STORE --rules", str(rules_path)
    )


def test_feed_and_audit_commands(run):
    assert "|unknown_contact|21|1|" in run("audit INPUT")
    assert "contact_name" in run("ingest-feed INPUT STORE")
    assert "|kept|21|" in run("merge-feed INPUT STORE")


def test_forecast_reuses_saved_models(run):
    first_output = run("forecast --as-of 2024-06-30 INPUT STORE")
    assert run("forecast --as-of 2024-06-30 --keep-models INPUT STORE") == first_output


def test_stream_stops_after_processing_available_data(run, example_dir):
    output = run(
        "stream customer-metrics --as-of 2024-06-30 INPUT STORE --arrivals",
        str(Path(example_dir, "sales_orders.*")),
    )
    assert "|1|A|2024-06-3010:00:00|-1|2|900.0|" in output


def test_fixed_date_stream_requires_as_of(run, capsys):
    with pytest.raises(SystemExit):
        run("stream tiers INPUT STORE --arrivals inbox")
    assert "tiers needs --as-of" in capsys.readouterr().err


def test_named_query_accepts_as_of_and_rules(run, tmp_path):
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text("selling_companies = [7]")
    assert "|3|2|2024-01-01|0.25|" in run("query latest_rates --as-of 2024-05-01 INPUT")
    assert "|3|4|2024-06-20|2.0|" in run(
        "query latest_rates INPUT --rules", str(rules_path)
    )


def test_cluster_model_saved_by_query_is_reused_for_later_date(spark, run, warehouse):
    run("query customer_clusters --as-of 2024-03-31 INPUT STORE")
    model_files = set(Path(warehouse.path("models")).rglob("*.parquet"))
    assert "|2024-06-30|3|" in run(
        "clusters --as-of 2024-06-30 --keep-models INPUT STORE"
    )
    assert set(Path(warehouse.path("models")).rglob("*.parquet")) == model_files
    with pytest.raises(FileExistsError, match="not empty"):
        run("query customer_clusters INPUT STORE")


def test_sketches_saved_by_query_support_other_periods(spark, run, warehouse):
    run("query approx_period_buyers --as-of 2024-06-30 INPUT STORE")
    sketches = spark.read.parquet(warehouse.path("daily_buyer_sketches"))
    day = date(2024, 3, 1)
    assert_same_rows(
        estimate_buyers_per_period(sketches, [(day, day)]), [("A", day, day, 3, 3)]
    )


def test_kpi_cube_saved_by_query_supports_filtering(spark, run, warehouse):
    run("query portfolio_kpis_by_filter --as-of 2024-06-20 INPUT STORE")
    cube = spark.read.parquet(warehouse.path("report/headline_cube"))
    rep_totals = cube.filter("rep_name = 'rep_2' and segment is null and tier is null")
    assert rep_totals.first().volume == 160


def test_named_query_writes_output(spark, run, example_dir, tmp_path):
    run("query latest_rates --as-of 2024-06-30 INPUT --output", str(tmp_path / "rates"))
    saved_df = spark.read.parquet(str(tmp_path / "rates"))
    assert_same_rows(saved_df, fetch_sql_rows(example_dir, "FROM $latest_rates"))


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    output = capsys.readouterr().out
    assert all(query.__doc__ in output for query in QUERIES.values())
