from collections import Counter

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    parametrize_queries,
    get_query_plan,
    rows_of,
    fetch_sql_rows,
)
from tierwise.analytics.sales_team import reassign_orphans
from tierwise.queries.sales import overdue_call_list

SCHEMA = "customer_id bigint, segment string, rep_name string, is_active_rep boolean"


def assert_matches_greedy_assignment(customers, reassignments):
    orphans = [
        (customer_id, segment, rep)
        for customer_id, segment, rep, is_active_rep in customers
        if not is_active_rep
    ]
    assert_same_rows([row[:3] for row in reassignments], orphans)
    for segment in {orphan[1] for orphan in orphans}:
        loads = Counter(
            rep
            for _, customer_segment, rep, is_active_rep in customers
            if is_active_rep and customer_segment == segment
        )
        segment_assignments = [row[3:] for row in reassignments if row[1] == segment]
        if not loads:
            assert set(segment_assignments) == {(None, None)}
            continue
        final_loads = loads + Counter(rep for rep, _ in segment_assignments)
        assert all(load == final_loads[rep] for rep, load in segment_assignments)
        for _ in segment_assignments:
            loads[min(loads, key=loads.get)] += 1
        assert final_loads.keys() == loads.keys()
        assert sorted(final_loads.values()) == sorted(loads.values())


@parametrize_queries("orphan_reassignment")
def test_snapshot_orphan_reassignment_balances_rep_loads(outcome):
    customers_sql = (
        "SELECT customer_id, segment, rep_name, is_active_rep FROM $rfm_snapshot"
    )
    reassignments = outcome.rows
    assert_matches_greedy_assignment(
        fetch_sql_rows(outcome.folder, customers_sql), reassignments
    )


@pytest.mark.usefixtures("large_scale")
def test_reassignment_balances_loads_for_any_orphan_count_and_row_order(spark):
    rows = [("no reps", "gone", False)]
    for orphan_count in range(25):
        reps = "a" + "b" + "ccc" + "d" * 8
        rows += [(f"{orphan_count} orphans", rep, True) for rep in reps]
        rows += [(f"{orphan_count} orphans", "gone", False)] * orphan_count
    customers = [(customer_id, *row) for customer_id, row in enumerate(rows)]
    reassignments = rows_of(reassign_orphans(create_df(spark, SCHEMA, customers)))
    assert_matches_greedy_assignment(customers, reassignments)
    assert_same_rows(
        reassign_orphans(create_df(spark, SCHEMA, customers[::-1])), reassignments
    )


def test_call_list_limit_is_applied_before_shuffle(spark, example_dir, capsys):
    query_plan = get_query_plan(overdue_call_list(spark, example_dir), capsys)
    assert "row_number(), 20, Partial" in query_plan
