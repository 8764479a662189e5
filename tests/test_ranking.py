"""Compare distributed order statistics and ranks with pandas results on the same data."""

import math
import random
from unittest.mock import patch

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc, desc

from tests.support import assert_same_rows, at_scale, create_materialized_df
from tierwise.operators import joins, order_statistics
from tierwise.operators.order_statistics import compute_exact_quantiles
from tierwise.operators.ranking import with_row_number, with_percentile, with_quintiles

SCHEMA = "id bigint, team string, x double"
FRACTIONS = {"least": 0.0, "p25": 0.25, "p60": 0.6, "most": 1.0}


def build_rows_with_ids(values_by_team: dict) -> list[tuple]:
    pairs = [
        (team, float(x)) for team, values in values_by_team.items() for x in values
    ]
    return [(row_id, *pair) for row_id, pair in enumerate(pairs)]


def generate_distributions() -> list[tuple]:
    rng = random.Random(3)
    return build_rows_with_ids(
        {
            "spread": [
                rng.lognormvariate(5, 3) * rng.choice([1, 1, -1]) for _ in range(300)
            ],
            "mostly tied": [0] * 200 + [rng.randrange(-3, 4) for _ in range(60)],
            "crowded": [1e9 + rng.randrange(500) / 10_000 for _ in range(200)],
            "adjacent doubles": [1.5 + step * math.ulp(1.5) for step in range(10)],
            "on the edges": range(10),
            "single": [7],
            None: [100, 200, 800, 900],
        }
    )


def group_by_team(rows):
    return (
        pd.DataFrame(rows, columns=["id", "team", "x"]).fillna("?").groupby("team")["x"]
    )


def score(percentile: float) -> int:
    return 1 + sum(percentile > boundary for boundary in (0.2, 0.4, 0.6, 0.8))


def check_quantiles(spark, rows):
    actual_df = compute_exact_quantiles(
        create_materialized_df(spark, SCHEMA, rows), ["team"], "x", FRACTIONS
    ).rows.fillna("?")
    expected = [
        (team, len(x), *x.quantile([*FRACTIONS.values()]))
        for team, x in group_by_team(rows)
    ]
    assert_same_rows(actual_df, expected)


def check_quintiles(spark, rows):
    group_pct = group_by_team(rows).rank(pct=True)
    global_pct = pd.Series([x for *_, x in rows]).rank(pct=True)
    expected = [
        (*row, score(p), score(1 - p), score(q))
        for row, p, q in zip(rows, group_pct, global_pct)
    ]
    assert_same_rows(
        with_quintiles(create_materialized_df(spark, SCHEMA, rows), "x", ["team"]),
        expected,
    )


@pytest.mark.parametrize("check", [check_quantiles, check_quintiles])
def test_order_statistics_are_exact_for_small_tables(spark, check):
    check(spark, generate_distributions())


@pytest.mark.parametrize("check", [check_quantiles, check_quintiles])
@pytest.mark.parametrize("broadcast_rows", [2, 1000])
def test_iterative_refinement_is_exact(spark, large_scale, check, broadcast_rows):
    with (
        patch.object(order_statistics, "CELLS_PER_SPLIT", 8),
        patch.object(joins, "MAX_BROADCAST_ROWS", broadcast_rows),
    ):
        check(spark, generate_distributions())


values = st.one_of(
    st.integers(-2, 2), st.floats(-1e12, 1e12).map(lambda x: round(x, 4))
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.sampled_from("abcdefgh"), st.lists(values, min_size=1), min_size=4
    )
)
def test_quintiles_match_full_sort_for_arbitrary_groups(spark, teams):
    with at_scale(spark):
        check_quintiles(spark, build_rows_with_ids(teams))


def test_nulls_are_unscored_and_do_not_affect_other_scores(spark):
    df = create_materialized_df(
        spark, SCHEMA, [(1, "a", 5.0), (2, "a", None), (3, "b", None)]
    )
    scored_df = with_quintiles(df, "x", ["team"]).drop("team", "x")
    assert_same_rows(
        scored_df, [(1, 5, 1, 5), (2, None, None, None), (3, None, None, None)]
    )


def test_percentiles_use_average_rank_for_ties(spark, large_scale):
    rows = [row for row in generate_distributions() if row[1] is not None]
    actual_df = with_percentile(
        create_materialized_df(spark, SCHEMA, rows), ["team"], "x", "p"
    ).select("id", "p")
    assert_same_rows(
        actual_df,
        list(zip([row[0] for row in rows], group_by_team(rows).rank(pct=True))),
    )


@pytest.mark.parametrize("group", [["team"], []])
def test_row_numbers_and_totals_are_correct_across_partitions(
    spark, large_scale, group
):
    pdf = pd.DataFrame(generate_distributions(), columns=["id", "team", "x"]).assign(
        everyone=1
    )
    sorted_pdf = pdf.sort_values(["x", "id"], ascending=[False, True])
    ids = sorted_pdf.groupby(group or "everyone", dropna=False)["id"]
    expected = list(
        zip(sorted_pdf["id"], ids.cumcount() + 1, ids.cumsum(), ids.transform("sum"))
    )

    actual_df = with_row_number(
        create_materialized_df(spark, SCHEMA, generate_distributions()),
        group,
        [desc("x"), asc("id")],
        "id",
    )
    assert_same_rows(
        actual_df.select("id", "list_position", "running_total", "group_total"),
        expected,
    )
