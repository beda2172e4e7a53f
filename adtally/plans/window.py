"""Load windows and the high-water marks used to derive them."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.errors import ConfigError
from adtally.functions.dates import guard_date_pushdown, date_literal
from adtally.functions.text import quoted
from adtally.operators.coercion import coerce
from adtally.operators.frames import union_with_label
from adtally.sources.tables import Table
from adtally.sources.warehouse import Warehouse

ONE_DAY = timedelta(days=1)

# Sentinel passed in place of a date to have the job derive it.
DERIVE = "NA"

DateParameter = str | date | None

# Dates just outside the range of ``date``, passed to query templates for unbounded windows.
_MIN_DATE_SENTINEL = "0000-12-31"
_MAX_DATE_SENTINEL = "+10000-01-01"


def parse_date_parameter(parameter: DateParameter) -> date | None:
    """Parse a job parameter as a date, returning None if it is omitted or ``NA``."""
    if parameter is None or parameter == DERIVE:
        return None
    if isinstance(parameter, date):
        return parameter
    try:
        return datetime.strptime(parameter, "%Y-%m-%d").date()
    except ValueError:
        raise ConfigError(
            f"'{parameter}' is neither {DERIVE} nor a yyyy-MM-dd date"
        ) from None


@dataclass(frozen=True)
class LoadWindow:
    """A date range with exclusive bounds, optionally limited to the dates in ``only``.

    A ``start`` of None means nothing has been loaded yet, so there is no lower bound. An ``end`` of
    None means a source has no data yet, so the window is empty; ``date.max`` means no upper bound.
    Unbounded windows also include placeholder dates such as 9999-12-31.
    """

    start: date | None
    end: date | None
    only: tuple[date, ...] | None = None

    @classmethod
    def of_days(cls, dates: Collection[date]) -> LoadWindow:
        """Create a window containing exactly the given dates."""
        if not dates:
            return cls(None, None, ())
        start = None if min(dates) == date.min else min(dates) - ONE_DAY
        return cls(start, day_after(max(dates)), tuple(sorted(dates)))

    @classmethod
    def of_days_in(cls, df: DataFrame) -> LoadWindow:
        """Create a window containing exactly the ``report_date`` values in ``df``."""
        return cls.of_days(distinct_days(df))

    @classmethod
    def spanning(cls, windows: Sequence[LoadWindow]) -> LoadWindow:
        """Return the smallest window covering all ``windows``, each of which must be non-empty."""
        starts = [window.start for window in windows]
        return cls(
            None if None in starts else min(starts),
            max(window.end for window in windows),
        )

    def __str__(self) -> str:
        if self.end is None:
            return "until every source has delivered"
        after = [f"after {self.start}"] if self.start else []
        before = [f"before {self.end}"] if self.end < date.max else []
        return " and ".join(after + before) or "of any date"

    @property
    def has_days(self) -> bool:
        """Whether the window contains at least one day."""
        if self.end == date.max:
            return self.start != date.max
        return self.end is not None and (
            self.start is None or self.end - self.start > ONE_DAY
        )

    def holds_row(self, column: str = "report_date") -> Column:
        """Build the window's filter condition, using literal bounds for predicate pushdown."""
        if not self.has_days:
            return F.lit(False)
        date_col = guard_date_pushdown(
            column, [self.start, self.end, *(self.only or ())]
        )
        in_window = (
            date_col.isNotNull()
            if self.end == date.max
            else date_col < date_literal(self.end)
        )
        if self.start is not None:
            in_window &= date_col > date_literal(self.start)
        if self.only is not None:
            in_window &= date_col.isin(*map(date_literal, self.only))
        return in_window

    def restrict(self, df: DataFrame, column: str = "report_date") -> DataFrame:
        """Filter to rows whose date is in the window."""
        return df.where(self.holds_row(column))

    def parameters(self) -> dict[str, date | str]:
        """Return the exclusive bounds, keyed by query template parameter name."""
        end = _MAX_DATE_SENTINEL if self.end == date.max else self.end
        return {"start_date": self.start or _MIN_DATE_SENTINEL, "end_date": end}


ALL_DAYS = LoadWindow(None, date.max)


def day_after(day: date) -> date:
    """Return the next day, capped at ``date.max``, for use as an exclusive end bound."""
    return day if day == date.max else day + ONE_DAY


def days_before(day: date | None, num_days: int) -> date | None:
    """Subtract days from a start bound. Return None (unbounded) if it is None or underflows."""
    return (
        day - timedelta(num_days) if day and (day - date.min).days >= num_days else None
    )


def common_end(source_dates: Iterable[date | None]) -> date | None:
    """Return the day after the earliest source high-water mark, or None if a source is empty.

    With no sources, the end is unbounded (``date.max``).
    """
    high_water_marks = list(source_dates)
    if None in high_water_marks:
        return None
    return day_after(min(high_water_marks, default=date.max))


def distinct_days(df: DataFrame, column: str = "report_date") -> list[date]:
    """Return the sorted distinct non-null dates. Low cardinality makes them safe to collect."""
    return sorted(day for (day,) in df.select(column).distinct().collect() if day)


def earliest_date(df: DataFrame) -> date | None:
    """Return the first column's minimum date, or None if ``df`` is empty or any date is null."""
    dates_df = coerce(df.select(df[0].alias("day")), {"day": "date"})
    return dates_df.agg(F.when(F.count("day") == F.count("*"), F.min("day"))).first()[0]


def report_dates(
    warehouse: Warehouse, tables: Iterable[Table], only: Column | None = None
) -> DataFrame:
    """Return each row's date as ``report_date`` and its table name as ``source``.

    ``only`` is an optional filter applied to each table.
    """

    def read_dates(table: Table) -> DataFrame:
        df = (
            warehouse.read(table) if only is None else warehouse.read(table).where(only)
        )
        dates_df = df.select(F.col(quoted(table.dated_by)).alias("report_date"))
        return coerce(dates_df, {"report_date": "date"})

    return union_with_label(
        "source", {table.name: read_dates(table) for table in tables}
    )


def latest_dates(
    warehouse: Warehouse, tables: Iterable[Table], likely_from: date | None = None
) -> dict[Table, date | None]:
    """Return each table's latest date (None if empty), scanning the date columns in one job.

    ``likely_from`` is a performance hint and does not affect the result. Rows from that date on are
    read first so the scan can skip older data; only tables with no such rows get a full scan.
    """
    tables = list(tables)
    if not tables:
        return {}
    dates_df = report_dates(warehouse, tables)
    if likely_from:
        dates_df = dates_df.where(F.col("report_date") >= date_literal(likely_from))
    latest_by_name = dict(
        dates_df.groupBy("source").agg(F.max("report_date")).collect()
    )
    latest = {table: latest_by_name.get(table.name) for table in tables}
    if likely_from:
        latest |= latest_dates(
            warehouse, [table for table in tables if latest[table] is None]
        )
    return latest
