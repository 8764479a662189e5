"""Resumable backfill of snapshot history for multiple dates."""

import logging
from collections.abc import Iterable, Iterator
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tierwise.plans.scoring import ScoringPlan
from tierwise.plans.scoring_run import SOURCES, publish_scores
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.sources.extracts import Extracts
from tierwise.sources.scratch import scratch_scope
from tierwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DATES_PER_PASS = 12


def get_semimonthly_dates(start_date: date, end_date: date) -> list[date]:
    """Return the 15th and the last day of each month within the inclusive date range."""
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [day for day in days if day.day == 15 or (day + timedelta(1)).day == 1]


def backfill(
    extracts: Extracts,
    warehouse: Warehouse,
    dates: Iterable[date],
    rules: Rules = DEFAULT_RULES,
    dates_per_pass: int = DATES_PER_PASS,
) -> DataFrame:
    """Write missing snapshots and thresholds, and return the snapshots for all ``dates``."""
    dates = list(dates)
    for written_dates in run_backfill_passes(
        extracts, warehouse, dates, rules, dates_per_pass
    ):
        log.info(
            "stored %d snapshots from %s to %s",
            len(written_dates),
            written_dates[0],
            written_dates[-1],
        )
    return warehouse.snapshots.read_partitions(dates)


def run_backfill_passes(
    extracts: Extracts,
    warehouse: Warehouse,
    dates: Iterable[date],
    rules: Rules = DEFAULT_RULES,
    dates_per_pass: int = DATES_PER_PASS,
) -> Iterator[list[date]]:
    """Run a backfill in passes, yielding each pass's dates after they are written.

    Each pass reads and shuffles the orders once for all of its dates. Dates with a complete
    snapshot are skipped, so an interruption loses at most the pass in progress.
    """
    if dates_per_pass < 1:
        raise ValueError("a pass must hold at least one date")
    extracts.check(*SOURCES)
    warehouse.create()
    missing_dates = [
        day for day in sorted(set(dates)) if not warehouse.snapshots.is_complete(day)
    ]
    for start in range(0, len(missing_dates), dates_per_pass):
        plan = ScoringPlan(
            extracts, missing_dates[start : start + dates_per_pass], rules
        )
        with scratch_scope():
            publish_scores(plan, warehouse)
        yield plan.dates
