"""Text, code and identifier expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewise.config import NULL_TOKENS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: str | Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The load rule for one cell: an "unknown" token becomes NULL, all else is kept."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def flag_when(predicate: Column) -> Column:
    """0/1 flag; a NULL predicate counts as false."""
    return F.when(predicate, 1).otherwise(0)


def matches_pattern(c: str | Column, regex: str) -> Column:
    """Unanchored regex search; NULL gives false."""
    return F.coalesce(_col(c).rlike(regex), F.lit(False))


def contains_text(c: str | Column, text: str) -> Column:
    """Case-sensitive substring test; NULL gives false."""
    return F.coalesce(_col(c).contains(text), F.lit(False))


def full_name(first: str | Column, last: str | Column) -> Column:
    """First, a space, last; a missing part becomes empty but the space stays."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def collapse_spaces(c: str | Column) -> Column:
    """Trim and collapse inner runs of spaces to one."""
    return F.regexp_replace(F.trim(_col(c)), " +", " ")


def normalized_street(c: str | Column) -> Column:
    """Street text for comparison: trimmed, single-spaced, upper case."""
    return F.upper(collapse_spaces(c))


def sorted_set(c: str | Column) -> Column:
    """Sorted distinct non-NULL values of a group (code-point order); NULL when none."""
    s = F.array_sort(F.collect_set(_col(c)))
    return F.when(F.size(s) > 0, s)


# Rewrites of an indictment number written as number/yy (years 2010-2019) into the
# trial unit's number-yyyy form: four digits keep their leading zeros stripped, three
# digits gain one.
INDICTMENT_REWRITES: tuple[tuple[str, str], ...] = (
    (r"0*([0-9]{4}[A-Z]*)/1", "$1-201"),
    (r"([0-9]{3}[A-Z]*)/1", "0$1-201"),
)


def normalize_indictment(c: str | Column) -> Column:
    """Rewrite ``01234/17`` as ``1234-2017`` and ``123N/18`` as ``0123N-2018``; empty gives NULL."""
    out = _col(c)
    for pattern, replacement in INDICTMENT_REWRITES:
        out = F.regexp_replace(out, pattern, replacement)
    return F.when(out != "", out)
