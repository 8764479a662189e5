"""Shared configuration for named queries: as-of date, rules and storage location."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import SparkSession

from tierwise.plans.backfill import get_semimonthly_dates
from tierwise.plans.scoring import Dates, ScoringPlan
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.sources.extracts import Extracts
from tierwise.sources.folders import Folder
from tierwise.sources.warehouse import Warehouse

BACKTEST_DAYS = 90


@dataclass(frozen=True)
class Setup:
    """Parameters of a named query. All other dates are derived from ``as_of``.

    Attributes:
        keep_in: A new or empty output directory for the tables and models that the query writes.
            Defaults to scratch space.
    """

    as_of: date = date(2024, 6, 30)
    rules: Rules = DEFAULT_RULES
    keep_in: str | None = None
    file_format: str = "parquet"

    @property
    def half_year(self) -> list[date]:
        """The last twelve scoring dates: ``as_of``, and the 15ths and month ends before it."""
        return self._scoring_dates()[-12:]

    @property
    def half_year_start(self) -> date:
        """The day after the last scoring date that precedes ``half_year``."""
        return self._scoring_dates()[-13] + timedelta(1)

    @property
    def trial_date(self) -> date:
        """The backtest cutoff: the latest date that is followed by a full ``trial_period``."""
        return self.as_of - timedelta(BACKTEST_DAYS + 1)

    @property
    def trial_period(self) -> tuple[date, date]:
        """The first and last day of the backtest, strictly between ``trial_date`` and ``as_of``."""
        return self.trial_date + timedelta(1), self.as_of - timedelta(1)

    def extracts(self, spark: SparkSession, extracts_dir: str) -> Extracts:
        """Return the extracts in ``extracts_dir``."""
        return Extracts(spark, extracts_dir, self.file_format)

    def plan(
        self,
        spark: SparkSession,
        extracts_dir: str,
        dates: Dates | None = None,
        with_names: bool = False,
    ) -> ScoringPlan:
        """Build a scoring plan. Customer names are opt-in because most queries do not show them."""
        extracts = self.extracts(spark, extracts_dir)
        return ScoringPlan(extracts, dates or self.as_of, self.rules, with_names)

    def warehouse(self, spark: SparkSession) -> Warehouse:
        """Return an empty warehouse. Queries replay whole jobs, so they must not use a live one."""
        if not self.keep_in:
            return Warehouse.temporary(spark)
        if any(Folder(spark, self.keep_in).names()):
            raise FileExistsError(
                f"a query needs a new warehouse, but {self.keep_in} is not empty"
            )
        return Warehouse(spark, self.keep_in)

    def _scoring_dates(self) -> list[date]:
        return [
            *get_semimonthly_dates(
                self.as_of - timedelta(200), self.as_of - timedelta(1)
            ),
            self.as_of,
        ]


DEFAULT_CONFIG = Setup()
