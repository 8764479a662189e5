"""The command line: one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tierwise.analytics.quality import audit_sources
from tierwise.functions.tiers import TIERS
from tierwise.models.clusters import FEATURE_COLUMNS, ClusterModel
from tierwise.models.forecasts import (
    RepurchaseForecast,
    SpendForecast,
    build_behaviour_features,
)
from tierwise.plans import feed
from tierwise.plans.audit import audit_warehouse
from tierwise.plans.backfill import DATES_PER_PASS, backfill
from tierwise.plans.report import Selection, export_rep_lists, write_report
from tierwise.plans.scoring import ScoringPlan
from tierwise.plans.scoring_run import run_scoring
from tierwise.plans.settings import get_settings_table
from tierwise.plans.spells import update_spells
from tierwise.queries.catalogue import QUERIES
from tierwise.queries.common import Setup
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.session import build_session
from tierwise.sources.extracts import FILE_FORMATS, Extracts
from tierwise.sources.warehouse import Warehouse
from tierwise.streaming import feed as feed_streams
from tierwise.streaming import orders as order_streams
from tierwise.streaming.job import StreamJob
from tierwise.streaming.rollover import DayRolloverStream

STREAMS: dict[str, Callable[[ScoringPlan, Warehouse], StreamJob]] = {
    "order-facts": order_streams.OrderFactsStream,
    "customer-metrics": order_streams.CustomerMetricsStream,
    "tiers": order_streams.TierRefreshStream,
    "daily-volume": order_streams.DailyVolumeStream,
    "lapse-alerts": order_streams.LapseAlertStream,
    "amended-metrics": feed_streams.AmendedMetricsStream,
    "feed-orders": lambda _plan, warehouse: feed_streams.FeedUpsertStream(warehouse),
    "rolling-scores": lambda plan, store: DayRolloverStream(
        plan.extracts, store, plan.rules
    ),
}
UNDATED_STREAMS = ("feed-orders", "rolling-scores")


def _rules(path: str) -> Rules:
    try:
        return Rules.from_toml(path)
    except (OSError, TypeError, ValueError) as problem:
        raise argparse.ArgumentTypeError(str(problem)) from problem


_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_ARGUMENTS = {
    "database": {"help": "catalog database, created if missing"},
    "dates": {**_DATE_ARG_OPTIONS, "nargs": "+", "help": "as-of dates"},
    "job": {"choices": STREAMS},
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of the queries below"},
    "--arrivals": {"required": True, "help": "folder to watch"},
    "--as-of": {
        **_DATE_ARG_OPTIONS,
        "help": "default: today, in UTC, except for streams",
    },
    "--compact": {
        "action": "store_true",
        "help": "fold recent changes into the tables at the end",
    },
    "--dates-per-pass": {
        "type": int,
        "default": DATES_PER_PASS,
        "help": "dates scored together",
    },
    "--every": {
        "help": "trigger interval, like '5 minutes'; without it, stop when caught up"
    },
    "--files-per-batch": {
        "type": int,
        "default": 1000,
        "help": "most files in one batch",
    },
    "--format": {
        "choices": FILE_FORMATS,
        "default": "parquet",
        "help": "of the extracts",
    },
    "--input": {"required": True, "help": "folder that holds the extracts"},
    "--keep-models": {
        "action": "store_true",
        "help": "use the stored models without training",
    },
    "--output": {"help": "folder to create for the result"},
    "--period-from": {
        **_DATE_ARG_OPTIONS,
        "help": "default: a year ago, or the first day with orders",
    },
    "--period-to": {**_DATE_ARG_OPTIONS, "help": "default: the last day with orders"},
    "--rebuild": {
        "action": "store_true",
        "help": "start over, after older dates have changed",
    },
    "--rep": {"help": "only this rep's customers, by exact name"},
    "--rules": {
        "type": _rules,
        "default": DEFAULT_RULES,
        "help": "TOML file of business rules",
    },
    "--segments": {"nargs": "+", "default": (), "help": "only these segments"},
    "--tiers": {
        "nargs": "+",
        "default": (),
        "choices": TIERS,
        "help": "only these tiers",
    },
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
}


class Commands:
    """The jobs. Each returns a table whose first rows are printed."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    @property
    def extracts(self) -> Extracts:
        return Extracts(self.spark, self.options.input, self.options.format)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @property
    def selection(self) -> Selection:
        o = self.options
        return Selection(
            o.as_of, o.period_from, o.period_to, o.rep, o.segments, o.tiers
        )

    def audit(self) -> DataFrame:
        """Count repeats, missing values and broken links in the extracts."""
        return audit_sources(self.extracts)

    def score(self) -> DataFrame:
        """Score every customer at one date and publish snapshot, facts and thresholds."""
        return run_scoring(
            self.extracts, self.warehouse, self.options.as_of, self.options.rules
        )

    def check(self) -> DataFrame:
        """Check that the newest stored snapshot, the order facts and the thresholds agree."""
        return audit_warehouse(self.warehouse, self.options.rules)

    def settings(self) -> DataFrame:
        """Show the policy and rules that each stored date was scored with."""
        return (
            get_settings_table(self.warehouse)
            .read()
            .orderBy("snapshot_date", ascending=False)
        )

    def backfill(self) -> DataFrame:
        """Store the snapshots that are missing for a list of dates."""
        o = self.options
        stored = backfill(
            self.extracts, self.warehouse, o.dates, o.rules, o.dates_per_pass
        )
        return stored.groupBy("snapshot_date").count().orderBy("snapshot_date")

    def spells(self) -> DataFrame:
        """Bring the compact tier history up to date with the stored snapshots."""
        return update_spells(self.warehouse, self.options.rebuild)

    def register(self) -> DataFrame:
        """Make the core tables available to SQL, as views in a catalog database."""
        return self.warehouse.register(self.options.database)

    def report(self) -> DataFrame:
        """Write the report tables for one selection of period, rep, segments and tiers."""
        return write_report(self.warehouse, self.selection, self.options.rules)

    def export(self) -> DataFrame:
        """Write each employed rep's ranked customer list to a folder of its own."""
        return export_rep_lists(self.warehouse, self.selection)

    def ingest_feed(self) -> DataFrame:
        """Decode the raw order feed into typed rows and a quarantine."""
        return feed.ingest_feed(self.extracts["order_feed"], self.warehouse)

    def merge_feed(self) -> DataFrame:
        """Merge the feed into the current orders, which start from the extract the first time."""
        orders = feed.CurrentOrdersTable(self.warehouse)
        if not orders.has_started():
            orders.start_from(self.extracts["sales_orders"])
        orders.merge_feed(self.extracts["order_feed"])
        if self.options.compact:
            orders.compact()
        return orders.read().groupBy("origin").count()

    def rescore(self) -> DataFrame:
        """Rescore a stored date with the feed applied, and list the customers that changed."""
        o = self.options
        return feed.rescore_after_feed(self.extracts, self.warehouse, o.as_of, o.rules)

    def forecast(self) -> DataFrame:
        """Store each active customer's chance of ordering and expected volume in 90 days."""
        customers = build_behaviour_features(
            self.extracts, self.options.as_of, self.options.rules
        )
        forecasts = customers
        for model in (
            RepurchaseForecast(self.warehouse),
            SpendForecast(self.warehouse),
        ):
            if not self.options.keep_models:
                model.train(customers)
            forecasts = model.predict(forecasts)
        columns = (
            "snapshot_date",
            "customer_id",
            "segment",
            "probability",
            "predicted_volume",
        )
        return self.warehouse.store("forecasts", forecasts.select(*columns)).orderBy(
            "customer_id"
        )

    def clusters(self) -> DataFrame:
        """Store the behaviour cluster of each active customer."""
        o = self.options
        active = ScoringPlan(self.extracts, o.as_of, o.rules).stored_metrics.filter(
            "active"
        )
        model = ClusterModel(self.warehouse)
        if not o.keep_models:
            model.train(active)
        assigned = model.assign(active).select(
            "snapshot_date", "customer_id", *FEATURE_COLUMNS, "cluster_id"
        )
        return self.warehouse.store("customer_clusters", assigned)

    def stream(self) -> DataFrame:
        """Run or resume a streaming job on the Parquet files that arrive in a folder."""
        o = self.options
        job = STREAMS[o.job](
            ScoringPlan(self.extracts, o.as_of, o.rules), self.warehouse
        )
        arrivals = job.read_source(o.arrivals, maxFilesPerTrigger=o.files_per_batch)
        job.start(arrivals, o.every).awaitTermination()
        if o.compact:
            job.compact()
        return job.read()

    def query(self) -> DataFrame:
        """Run a named query, and optionally keep its result and its tables in new folders."""
        o = self.options
        rows = QUERIES[o.name](
            self.spark, o.input, Setup(o.as_of, o.rules, o.warehouse, o.format)
        )
        if not o.output:
            return rows
        rows.write.parquet(o.output)
        return self.spark.read.parquet(o.output)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands."""
    parser = argparse.ArgumentParser(
        "tierwise", description="RFM customer analytics on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *arguments: str, epilog: str | None = None):
        subcommand = subcommands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subcommand.set_defaults(command=command)
        for argument in arguments:
            subcommand.add_argument(argument, **_ARGUMENTS[argument])
        return subcommand

    tables = ("--input", "--format", "--warehouse")
    scoring = (*tables, "--as-of", "--rules")
    filters = ("--period-from", "--period-to", "--rep", "--segments", "--tiers")
    purposes = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )

    add(Commands.audit, "--input", "--format")
    add(Commands.score, *scoring)
    add(Commands.check, "--warehouse", "--rules")
    add(Commands.settings, "--warehouse")
    add(Commands.backfill, "dates", *tables, "--rules", "--dates-per-pass")
    add(Commands.spells, "--warehouse", "--rebuild")
    add(Commands.register, "database", "--warehouse")
    add(Commands.report, "--warehouse", "--as-of", "--rules", *filters)
    add(Commands.export, "--warehouse", "--as-of", *filters)
    add(Commands.ingest_feed, *tables)
    add(Commands.merge_feed, *tables, "--compact")
    add(Commands.rescore, *scoring)
    add(Commands.forecast, *scoring, "--keep-models")
    add(Commands.clusters, *scoring, "--keep-models")
    add(
        Commands.stream,
        "job",
        *scoring,
        "--arrivals",
        "--every",
        "--files-per-batch",
        "--compact",
    )
    query = ("name", "--input", "--format", "--as-of", "--rules", "--output")
    add(Commands.query, *query, epilog=purposes).add_argument(
        "--warehouse", help="new folder in which to keep the query's tables and models"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job and print the start of its result."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    if not getattr(options, "as_of", None):
        if options.command is Commands.stream and options.job not in UNDATED_STREAMS:
            parser.error(
                f"{options.job} needs --as-of; rolling-scores follows the date by itself"
            )
        options.as_of = datetime.now(UTC).date()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tierwise").setLevel(logging.INFO)
    spark = build_session(f"tierwise {options.command.__name__}")
    options.command(Commands(spark, options)).show(truncate=40)
