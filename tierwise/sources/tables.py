"""Tables with a declared schema, stored as plain Parquet directories that any reader can open."""

from collections.abc import Iterable
from datetime import date
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierwise.session import run_concurrently
from tierwise.sources.folders import Folder

_SCHEMA_FILE = "_common_metadata"
_SUCCESS_FILE = "_SUCCESS"
_OUTPUT_FILE_PREFIXES = (
    "part-",
    "_",
    ".part-",
    "._",
    ".spark-staging",
)  # Files written by Spark.


def overwrite(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Overwrite ``path`` with ``df``, raising if it contains anything other than Spark output."""
    allowed_prefixes = (
        (*_OUTPUT_FILE_PREFIXES, f"{partition_col}=")
        if partition_col
        else _OUTPUT_FILE_PREFIXES
    )
    for name in Folder(df.sparkSession, path).names():
        if not name.startswith(allowed_prefixes):
            raise FileExistsError(
                f"will not overwrite {path}: {name} is not part of a table"
            )
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_col)


class Table:
    """A Parquet table that is fully overwritten on each write."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.folder = Folder(spark, path)

    def create(self) -> None:
        """Create an empty table if none exists, writing the schema to a Parquet metadata file."""
        if not (self.folder.has(_SCHEMA_FILE) or self.is_written()):
            buffer = pa.BufferOutputStream()
            pq.write_metadata(to_arrow_schema(self.schema), buffer)
            self.folder.write(_SCHEMA_FILE, buffer.getvalue().to_pybytes())

    def is_written(self) -> bool:
        """Return whether a write to the table has completed."""
        return self.folder.has(_SUCCESS_FILE)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._scan().select(*self.schema.names)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        overwrite(self.conform(df), self.path)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, raising if any is missing."""
        return df.select(*self.schema.names).to(self.schema)

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


class PartitionedTable(Table):
    """A table written with dynamic partition overwrite.

    New rows are staged and committed only when their job succeeds, so existing rows stay
    readable during a write and after a failed one.

    Args:
        partition_col: Name of the partition column.
        partition_expr: Expression that derives the partition column, if it is not in the schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_col: str,
        partition_expr: Column | None = None,
    ):
        super().__init__(spark, path, schema)
        self.partition = partition_col
        self.partition_value = (
            col(partition_col) if partition_expr is None else partition_expr
        )

    def partitions(self) -> list[str]:
        """Return the values of non-empty partitions from the directory listing, without a scan."""
        prefix = f"{self.partition}="
        partition_dirs = [
            name for name in self.folder.names() if name.startswith(prefix)
        ]
        return sorted(
            name.removeprefix(prefix)
            for name in partition_dirs
            if self._a_data_file(name)
        )

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read the given partitions, using partition pruning to skip all others."""
        partition_filter = (
            col(self.partition).cast("string").isin([str(value) for value in values])
        )
        df = self._scan()
        if self.partition not in df.columns:
            return df  # A derived partition column is absent until the first partition is written.
        return df.where(partition_filter).select(*self.schema.names)

    def replace(self, df: DataFrame) -> None:
        self.replace_partitions(df, self.partitions())

    def replace_partitions(self, df: DataFrame, values: Iterable) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``values``."""
        self.create()
        partition_dirs = [f"{self.partition}={value}" for value in values]
        old_files = {
            name: file for name in partition_dirs if (file := self._a_data_file(name))
        }
        (
            self.conform(df)
            .withColumn(self.partition, self.partition_value)
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite", partitionBy=self.partition)
        )
        # Dynamic overwrite skips partitions that receive no rows, so their old files remain.
        stale_dirs = [
            name
            for name, file in old_files.items()
            if self.folder.has(f"{name}/{file}")
        ]
        run_concurrently(
            self.spark,
            *[partial(self._replace_with_nothing, name) for name in stale_dirs],
        )

    def _a_data_file(self, partition_dir: str) -> str | None:
        return next(
            (n for n in self.folder.names(partition_dir) if n.endswith(".parquet")),
            None,
        )

    def _replace_with_nothing(self, partition_dir: str) -> None:
        """Truncate a partition. An empty partitioned write leaves no data file in the listing."""
        empty_df = self.spark.range(0).withColumn(self.partition, lit(0))
        overwrite(empty_df, f"{self.path}/{partition_dir}", self.partition)


class DatedTable(PartitionedTable):
    """A history table partitioned by ``snapshot_date``, in which any date can be rerun."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        super().__init__(spark, path, schema, "snapshot_date")

    def dates(self) -> list[date]:
        """Return the snapshot dates that have rows, oldest first."""
        return [date.fromisoformat(value) for value in self.partitions()]

    def is_complete(self, snapshot_date: date) -> bool:
        """Return whether a write for this date has completed, even if it produced no rows."""
        return self.folder.has(f"{self.partition}={snapshot_date}/{_SUCCESS_FILE}")

    def replace_dates(self, df: DataFrame, dates: Iterable[date]) -> None:
        """Overwrite the given dates, even those with no rows in ``df``, leaving others untouched."""
        dates = list(dates)
        self.replace_partitions(df, dates)
        for snapshot_date in dates:
            self.folder.write(f"{self.partition}={snapshot_date}/{_SUCCESS_FILE}")
