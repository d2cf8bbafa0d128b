"""Calendar periods as column expressions.

A period is labelled by its last day. Every labelling rule also has an
integer index (months since year 0, or days for weeks) so that per-asset
windows can use range frames and calendars can be generated with
``sequence`` on integers.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_index(d: Column) -> Column:
    """Months since January of year 0."""
    return F.year(d) * 12 + F.month(d) - 1


def month_end_from_index(i: Column) -> Column:
    """Last day of the month with the given month index."""
    return F.last_day(F.make_date(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1)))


def month_end(d: Column) -> Column:
    """Last day of the date's month."""
    return F.last_day(d)


def quarter_end(d: Column) -> Column:
    """Last day of the date's calendar quarter."""
    return F.last_day(F.add_months(F.trunc(d, "quarter"), 2))


def year_end(d: Column) -> Column:
    """31 December of the date's year."""
    return F.make_date(F.year(d), F.lit(12), F.lit(31))


def week_end_sunday(d: Column) -> Column:
    """The Sunday on or after the date (weeks run Monday to Sunday)."""
    return F.date_add(d, ((F.lit(8) - F.dayofweek(d)) % 7).cast("int"))


def day_index(d: Column) -> Column:
    """Days since 1970-01-01."""
    return F.datediff(d, F.lit("1970-01-01").cast("date"))


def date_from_day_index(i: Column) -> Column:
    """The date a given number of days after 1970-01-01."""
    return F.date_add(F.lit("1970-01-01").cast("date"), i.cast("int"))


@dataclass(frozen=True)
class Frequency:
    """A calendar grain: how a date maps to its period and how periods step.

    ``index`` maps a date to an integer position; ``label`` maps that
    integer back to the period-end date. Consecutive periods are ``step``
    apart in index space.
    """

    name: str
    index: Callable[[Column], Column]
    label: Callable[[Column], Column]
    step: int
    periods_per_year: int


def _month_bucket(months: int) -> Callable[[Column], Column]:
    return lambda d: F.floor(month_index(d) / months) * months + (months - 1)


MONTHLY = Frequency("monthly", month_index, month_end_from_index, 1, 12)
QUARTERLY = Frequency("quarterly", _month_bucket(3), month_end_from_index, 3, 4)
YEARLY = Frequency("yearly", _month_bucket(12), month_end_from_index, 12, 1)
DAILY = Frequency("daily", day_index, date_from_day_index, 1, 252)
WEEKLY = Frequency("weekly", lambda d: day_index(week_end_sunday(d)), date_from_day_index, 7, 52)

FREQUENCIES = {f.name: f for f in (MONTHLY, QUARTERLY, YEARLY, WEEKLY)}

