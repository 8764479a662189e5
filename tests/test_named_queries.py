"""Compare each named query with its reference SQL definition."""

from tests.support import assert_same_rows, parametrize_queries, run_sql
from tierwise.queries.catalogue import QUERIES
from tierwise.queries.definitions import has_definition


@parametrize_queries(*filter(has_definition, QUERIES))
def test_query_matches_reference_sql(outcome, query):
    expected_columns, expected_rows = run_sql(outcome.folder, f"FROM ${query}")
    assert outcome.columns == expected_columns
    assert_same_rows(outcome.rows, expected_rows)
