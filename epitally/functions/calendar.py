"""Calendar keys: ISO weeks (Monday first) and calendar months, each with its year."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_COLUMN = re.compile(r"^d_(\d{4})_(\d{2})_(\d{2})$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_week_year(d: Column | str) -> Column:
    """The ISO week-numbering year, so that 2021-01-01 belongs to 2020-W53."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")


def week_label(d: Column | str) -> Column:
    """'W' plus the unpadded ISO week number."""
    return F.concat(F.lit("W"), F.weekofyear(_col(d)).cast("string"))


def year_of(d: Column | str) -> Column:
    return F.year(_col(d)).cast("int")


def month_of(d: Column | str) -> Column:
    return F.month(_col(d)).cast("int")


def day_column_date(name: str) -> dt.date:
    """The date of a wide-table day column named ``d_yyyy_MM_dd``."""
    m = _DAY_COLUMN.match(name)
    if not m:
        raise ValueError(f"not a day column: {name!r}")
    return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))


def _slices(dates: list[dt.date], period: Callable[[dt.date], tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    out: list[tuple[int, int, int, int]] = []
    for i, d in enumerate(dates):
        key = period(d)
        if out and out[-1][:2] == key and out[-1][2] + out[-1][3] == i:
            *_, s, n = out[-1]
            out[-1] = (*key, s, n + 1)
        else:
            out.append((*key, i, 1))
    return out


def month_slices(dates: list[dt.date]) -> list[tuple[int, int, int, int]]:
    """Runs of consecutive positions in one calendar month: (year, month, start, length)."""
    return _slices(dates, lambda d: (d.year, d.month))


def week_slices(dates: list[dt.date]) -> list[tuple[int, int, int, int]]:
    """Runs of consecutive positions in one ISO week: (week-year, week, start, length)."""
    return _slices(dates, lambda d: tuple(d.isocalendar())[:2])
