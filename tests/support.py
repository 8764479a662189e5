"""Building small extracts, and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tierwise.operators import joins, order_statistics
from tierwise.queries.definitions import render_sql
from tierwise.sources import keyed
from tierwise.sources.schemas import EXTRACT_SCHEMAS
from tierwise.sources.scratch import materialize

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


class Crash(Exception):
    """A failure that a test injects."""


class QueryResult(NamedTuple):
    """The result of a named query over the extracts in a folder."""

    folder: str
    columns: list[tuple[str, str]]
    rows: list[tuple]

    @property
    def table(self) -> pd.DataFrame:
        return pd.DataFrame(self.rows, columns=[name for name, _ in self.columns])


def parametrize_queries(*names: str):
    """Marks a test of the ``outcome`` of these named queries."""
    return pytest.mark.parametrize("query", names)


def parametrize_example_query(name: str):
    """Marks a test of the ``outcome`` of a named query over the worked example."""
    only_example = pytest.mark.parametrize("outcome", ["example"], indirect=True)
    return lambda test: only_example(parametrize_queries(name)(test))


def create_arrow_table(schema: str, rows) -> pa.Table:
    fields = [column.split() for column in schema.split(",")]
    columns = list(zip(*rows)) or [()] * len(fields)
    typed = zip(fields, columns, strict=True)
    return pa.table(
        {name: pa.array(values, ARROW_TYPES[kind]) for (name, kind), values in typed}
    )


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def create_materialized_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return materialize(create_df(spark, schema, rows))


def write_extracts(folder: Path, **tables) -> str:
    """Write every extract; those not given are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in EXTRACT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def rows_of(result: DataFrame) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in result.toArrow().columns]))


def to_pandas(result: DataFrame) -> pd.DataFrame:
    return result.toArrow().to_pandas()


def get_query_plan(result: DataFrame, capsys) -> str:
    capsys.readouterr()
    result.explain("formatted")
    return capsys.readouterr().out


def run_sql(folder, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Columns and rows of a statement that may use the library's ``$name`` definitions."""
    with duckdb.connect() as database:
        for name in EXTRACT_SCHEMAS:
            database.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        described = database.execute(f"DESCRIBE {render_sql(sql)}").fetchall()
        columns = [
            (name, SPARK_TYPES.get(kind, kind.lower())) for name, kind, *_ in described
        ]
        return columns, database.execute(render_sql(sql)).fetchall()


def fetch_sql_rows(folder, sql: str) -> list[tuple]:
    return run_sql(folder, sql)[1]


def fetch_sql_table(folder, sql: str) -> pd.DataFrame:
    return QueryResult(folder, *run_sql(folder, sql)).table


def assert_same_rows(actual, expected) -> None:
    """Equal as multisets; doubles may differ in their last few digits."""

    def sort_key(row):
        exact_first = sorted(row, key=lambda value: isinstance(value, float))
        return [
            repr(round(v, 6) + 0.0 if isinstance(v, float) else v) for v in exact_first
        ]

    def same(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, int | float):
            return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-10)
        return a == b

    actual = rows_of(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(same, got, wanted)
        ), f"{got} != {wanted}"


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]):
    before = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


@contextmanager
def at_scale(spark: SparkSession):
    """Shrink the size limits, so that small tables take the ways meant for huge ones."""
    planner = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with (
        settings(spark, planner),
        patch.multiple(joins, HOT_KEY_ROWS=12, HOT_KEY_SAMPLE=1.0),
        patch.object(keyed, "COMPACT_AT_SHARE", math.inf),
        patch.multiple(
            order_statistics,
            MAX_BYTES_BY_VALUE=0,
            MAX_ROWS_BY_VALUE=3,
            CELLS_PER_E_FOLD=1,
        ),
    ):
        yield
