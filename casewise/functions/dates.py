"""Date handling for the exports: text dates in several formats, calendar months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewise.config import DATE_FORMATS

# Shape each format must have before it is parsed; Spark's parser alone is lenient
# about widths, and a shape check keeps "2017-3-5" or padded text out.
FORMAT_SHAPES: dict[str, str] = {
    "yyyyMMdd": r"^[0-9]{8}$",
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shape_of(c: str | Column, fmt: str) -> Column:
    """True when the text has the shape of ``fmt`` (not yet a real date)."""
    return _col(c).rlike(FORMAT_SHAPES[fmt])


def parse_date(c: str | Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Text to DATE trying each format in turn; impossible or malformed dates give NULL."""
    c = _col(c)
    return F.coalesce(
        *[F.when(shape_of(c, f), F.try_to_date(c, f)) for f in formats]
    )


def as_date_literal(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def months_before(as_of: dt.date | str | Column, n: int) -> Column:
    """Calendar months back from ``as_of``; a day past the month's end clamps to it."""
    base = as_of if isinstance(as_of, Column) else as_date_literal(as_of)
    return F.add_months(base, -n)


def duration_days(start: str | Column, end: str | Column) -> Column:
    """Days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def age_years(dob: str | Column, at: str | Column) -> Column:
    """Age in whole years of 365.2425 days, as the frame profile counts it."""
    return F.floor(F.datediff(_col(at), _col(dob)) / F.lit(365.2425)).cast("int")


def calendar_age(dob: str | Column, at: str | Column) -> Column:
    """Age in whole calendar years: birthdays counted by month and day."""
    dob, at = _col(dob), _col(at)
    before_birthday = (F.month(at) < F.month(dob)) | (
        (F.month(at) == F.month(dob)) & (F.dayofmonth(at) < F.dayofmonth(dob))
    )
    return (F.year(at) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)).cast("int")
