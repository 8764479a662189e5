"""The warehouse: a root directory containing every table the jobs publish."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from tierwise.functions.dates import truncate_to_date
from tierwise.sources import schemas
from tierwise.sources.scratch import ScratchFolder
from tierwise.sources.tables import DatedTable, PartitionedTable, Table


class Warehouse:
    """Tables stored in subdirectories of ``root``. Other contents of ``root`` are never modified."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        if not self.root:
            raise ValueError("the warehouse needs a folder of its own")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch space, for runs whose tables need not persist."""
        return cls(spark, ScratchFolder(spark).path)

    @cached_property
    def snapshots(self) -> DatedTable:
        """Scores and tier of every customer, per scoring date."""
        return DatedTable(
            self.spark, self.path("rfm_snapshots"), schemas.SNAPSHOTS_SCHEMA
        )

    @cached_property
    def thresholds(self) -> DatedTable:
        """High-spend thresholds per scoring date, segment and rep."""
        return DatedTable(
            self.spark, self.path("rep_thresholds"), schemas.THRESHOLDS_SCHEMA
        )

    @cached_property
    def order_facts(self) -> PartitionedTable:
        """Currency-converted, segmented orders from the last scoring run, partitioned by quarter."""
        quarter = trunc(truncate_to_date("ordered_at"), "quarter")
        return PartitionedTable(
            self.spark,
            self.path("order_facts"),
            schemas.ORDER_FACTS_SCHEMA,
            "order_quarter",
            quarter,
        )

    @cached_property
    def segments(self) -> Table:
        """The current segment assignment of each customer."""
        return Table(self.spark, self.path("segments"), schemas.SEGMENTS_SCHEMA)

    def facts_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read the order facts from the quarterly partitions that overlap the date range."""
        quarter_start = start_date.replace(
            month=start_date.month - (start_date.month - 1) % 3, day=1
        )
        quarters = map(date.fromisoformat, self.order_facts.partitions())
        return self.order_facts.read_partitions(
            q for q in quarters if quarter_start <= q <= end_date
        )

    def path(self, name: str) -> str:
        """Return the path of the named table, model or checkpoint."""
        return f"{self.root}/{name}"

    def create(self) -> None:
        """Create any of the four core tables that do not exist."""
        for table in self.core_tables():
            table.create()

    def register(self, database: str) -> DataFrame:
        """Register the core tables in a catalog database, created if missing, and list its views.

        They are registered as views over the table paths, so new dates need no partition repair.
        """
        self.create()
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
        for table in self.core_tables():
            view_name = f"{_quote_identifier(database)}.{table.path.rpartition('/')[2]}"
            query = f"SELECT {', '.join(table.schema.names)} FROM parquet.{_quote_identifier(table.path)}"
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {view_name} AS {query}")
        return self.spark.sql(f"SHOW VIEWS IN {_quote_identifier(database)}")

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with ``df`` and read it back."""
        table = Table(self.spark, self.path(name), df.schema)
        table.replace(df)
        return table.read()

    def core_tables(self) -> tuple[Table, ...]:
        """Return the tables that a scoring run publishes."""
        return self.snapshots, self.thresholds, self.order_facts, self.segments


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
