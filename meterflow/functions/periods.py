"""Billing periods: bounds and file labels derived from one reference date.

A billing run is anchored at a reference date R (normally the first day of
the month being billed). The current period M is [R, R + 1 month) and the
prior period M-1 is [R - 1 month, R), both half-open in UTC, so a run at
23:59:59.5 on a month's last day belongs to that month. Invoices are dated in
the run month, the month after M.

The usage export for M carries a zero-based month in its file name:
January 2025 is 'unattended_usage_2025-0.csv', December 2024 is
'unattended_usage_2024-11.csv'.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USAGE_FILE_PREFIX = "unattended_usage_"
USAGE_FILE_SUFFIX = ".csv"

UTC = dt.timezone.utc


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar-month arithmetic clamped at month end (Jan 31 + 1 month = Feb 28/29)."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(day.day, last))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


@dataclass(frozen=True)
class BillingPeriod:
    """Bounds and labels of the billing run anchored at `ref_date`."""

    ref_date: dt.date

    @classmethod
    def of(cls, ref_date="2025-01-01") -> "BillingPeriod":
        return cls(as_date(ref_date))

    @property
    def current_start(self) -> dt.date:
        return self.ref_date

    @property
    def current_end(self) -> dt.date:
        return add_months(self.ref_date, 1)

    @property
    def prior_start(self) -> dt.date:
        return add_months(self.ref_date, -1)

    @property
    def prior_end(self) -> dt.date:
        return self.ref_date

    @property
    def run_month(self) -> dt.date:
        """First day of the month invoices are dated in (the month after M)."""
        first = self.ref_date.replace(day=1)
        return add_months(first, 1)

    @property
    def file_label(self) -> str:
        return f"{self.ref_date.year}-{self.ref_date.month - 1}"

    @property
    def report_label(self) -> str:
        return f"{self.ref_date.year}-{self.ref_date.month}"

    @property
    def minutes_label(self) -> str:
        return f"{self.ref_date.year:04d}-{self.ref_date.month:02d}"

    @property
    def usage_file(self) -> str:
        return f"{USAGE_FILE_PREFIX}{self.file_label}{USAGE_FILE_SUFFIX}"

    def window(self, which: str) -> tuple[dt.datetime, dt.datetime]:
        """UTC [start, end) of 'prior', 'current' or 'both' (prior start to current end)."""
        if which == "prior":
            return utc_midnight(self.prior_start), utc_midnight(self.prior_end)
        if which == "current":
            return utc_midnight(self.current_start), utc_midnight(self.current_end)
        if which == "both":
            return utc_midnight(self.prior_start), utc_midnight(self.current_end)
        raise ValueError(f"unknown window {which!r}")


def in_window(ts, bounds: tuple[dt.datetime, dt.datetime]) -> Column:
    """Half-open range test on a timestamp column; pushed down to the scan."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= F.lit(bounds[0])) & (c < F.lit(bounds[1]))


def usage_month_of_file(source_file) -> Column:
    """'yyyy-MM' (one-based) of the month a zero-based usage file name stands for."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    year = F.regexp_extract(c, r"(\d{4})-(\d{1,2})\.csv$", 1)
    month0 = F.regexp_extract(c, r"(\d{4})-(\d{1,2})\.csv$", 2)
    ok = (year != "") & (month0 != "")
    start = F.make_date(year.cast("int"), F.lit(1), F.lit(1))
    return F.when(ok, F.date_format(F.add_months(start, month0.cast("int")), "yyyy-MM"))


def billing_periods(ref_dates: DataFrame, column: str = "ref_date") -> DataFrame:
    """Bounds and labels for every reference date in `ref_dates` (a date column)."""
    r = F.col(column)
    return ref_dates.select(
        r.alias("ref_date"),
        r.alias("current_start"),
        F.add_months(r, 1).alias("current_end"),
        F.add_months(r, -1).alias("prior_start"),
        r.alias("prior_end"),
        F.concat_ws("-", F.year(r).cast("string"), (F.month(r) - 1).cast("string")).alias("file_label"),
        F.concat_ws("-", F.year(r).cast("string"), F.month(r).cast("string")).alias("report_label"),
        F.date_format(r, "yyyy-MM").alias("minutes_label"),
    )
