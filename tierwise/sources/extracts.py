"""Read and validate input tables using their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierwise.functions.dates import instant_to_utc
from tierwise.session import run_concurrently
from tierwise.sources import schemas

_SELF_DESCRIBING_FORMATS = ("parquet", "orc")
# Stored types that the Parquet reader can losslessly promote to the declared type.
_PARQUET_TYPE_PROMOTIONS = {
    "int": "bigint",
    "float": "double",
    "timestamp": "timestamp_ntz",
}
_READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "nullValue": "\0",  # Only an unquoted empty field is null; a quoted one is an empty string.
    },
}
FILE_FORMATS = tuple(_READ_OPTIONS)
# Only these tables allow newlines in a field, because multiline CSV files are not splittable.
_FREE_TEXT_TABLES = ("customer_segments", "order_feed", "reps")


class SchemaMismatchError(ValueError):
    """Raised when an extract is missing a declared column or has a mismatched column type."""


class Extracts:
    """Input tables in one directory, each stored as a file or subdirectory named ``TABLE.FORMAT``.

    Args:
        overrides: DataFrames to use instead of the tables in the directory, for example from a
            catalog or a JDBC source. Timezone-aware timestamps are converted to UTC wall time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"file format must be one of {FILE_FORMATS}, not {file_format!r}"
            )
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.file_format = file_format
        self._frames = {
            name: _convert_timestamps_to_utc(df)
            for name, df in (overrides or {}).items()
        }
        self._given = frozenset(self._frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._load(name, schemas.EXTRACT_SCHEMAS[name])
        return self._frames[name]

    def replacing(self, **overrides: DataFrame) -> Extracts:
        """Return a copy with the named tables overridden by the given DataFrames."""
        existing_overrides = {name: self._frames[name] for name in self._given}
        return Extracts(
            self.spark, self.folder, self.file_format, existing_overrides | overrides
        )

    def check(self, *names: str) -> None:
        """Validate that each table can be opened and has its declared columns and types.

        Reading with an explicit schema silently fills missing columns with nulls, so jobs that
        publish call this first. Text formats store no types, so they fail at read time instead.
        """
        errors_per_table = run_concurrently(
            self.spark, *[partial(self._problems, name) for name in names]
        )
        if any(errors_per_table):
            raise SchemaMismatchError("; ".join(chain(*errors_per_table)))

    def _problems(self, name: str) -> list[str]:
        use_file_schema = (
            name not in self._given and self.file_format in _SELF_DESCRIBING_FORMATS
        )
        actual_types = dict(
            (self._load(name, None) if use_file_schema else self[name]).dtypes
        )
        errors = []
        for field in StructType.fromDDL(schemas.EXTRACT_SCHEMAS[name]):
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name, "missing")
            is_promotable = (
                self.file_format == "parquet"
                and _PARQUET_TYPE_PROMOTIONS.get(actual) == expected
            )
            if actual != expected and not is_promotable:
                errors.append(
                    f"{name}.{field.name} should be {expected} but is {actual}"
                )
        return errors

    def _load(self, name: str, schema: str | None) -> DataFrame:
        path = f"{self.folder}/{name}.{self.file_format}"
        options = _READ_OPTIONS[self.file_format]
        if self.file_format == "csv" and name in _FREE_TEXT_TABLES:
            options = options | {"multiLine": "true"}
        return self.spark.read.load(path, self.file_format, schema, **options)


def _convert_timestamps_to_utc(df: DataFrame) -> DataFrame:
    tz_aware_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return df.withColumns({name: instant_to_utc(df[name]) for name in tz_aware_cols})
