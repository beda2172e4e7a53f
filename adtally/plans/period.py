"""Reporting periods for verifications and statements."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.errors import ConfigError
from adtally.functions.dates import date_literal
from adtally.plans.window import DERIVE, DateParameter, parse_date_parameter

# Default period start, period end and report date, as offsets in days before today.
_START_DAYS_AGO = 13
_END_DAYS_AGO = 2
_REPORT_DAYS_AGO = 1


class Period(NamedTuple):
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``report_date`` is in the period."""
        if self == (date.min, date.max):
            return df
        return df.where(F.col("report_date").between(*map(date_literal, self)))

    def days(self, spark: SparkSession) -> DataFrame:
        """Build a date spine with one ``report_date`` row per day in the period."""
        offsets_df = spark.range((self.last - self.first).days + 1, numPartitions=1)
        date_col = F.date_add(date_literal(self.first), F.col("id").cast("int"))
        return offsets_df.select(date_col.alias("report_date"))


@dataclass(frozen=True)
class ReportDates:
    """The period bounds and report date of a verification. Unspecified dates are None."""

    start: date | None
    end: date | None
    report: date | None

    @classmethod
    def resolve(
        cls,
        start: DateParameter = DERIVE,
        end: DateParameter = DERIVE,
        report: DateParameter = DERIVE,
        today: date | None = None,
    ) -> ReportDates:
        """Parse the dates, deriving defaults from today only if all three are unspecified."""
        parsed_dates = [
            parse_date_parameter(parameter) for parameter in (start, end, report)
        ]
        if any(parsed_dates):
            return cls(*parsed_dates)
        today = today or date.today()
        days_ago = (_START_DAYS_AGO, _END_DAYS_AGO, _REPORT_DAYS_AGO)
        return cls(*(today - timedelta(days=days) for days in days_ago))

    def period(self) -> Period:
        """Return the period, or raise ``ConfigError`` if either bound is missing."""
        if self.start is None or self.end is None:
            raise ConfigError(
                "give a start and an end date, or none of the three dates"
            )
        return Period(self.start, self.end)

    def report_date(self) -> date:
        """Return the report date, or raise ``ConfigError`` if it is missing."""
        if self.report is None:
            raise ConfigError("give a report date, or none of the three dates")
        return self.report

    def parameters(self) -> dict[str, date]:
        """Return the dates that are set, keyed by query template parameter name."""
        params = {
            "start_date": self.start,
            "end_date": self.end,
            "report_date": self.report,
        }
        return {name: day for name, day in params.items() if day is not None}
