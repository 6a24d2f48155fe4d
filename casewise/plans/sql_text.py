"""Parts of the reference SQL (DuckDB dialect), which reads the raw exports as views."""

from __future__ import annotations

from casewise.config import NULL_TOKENS
from casewise.sources.tables import EXPORT_COLUMNS


def sql_list(values: tuple[str, ...]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def loaded(table: str) -> str:
    """SELECT of an export with the load rule applied to every column."""
    tokens = sql_list(NULL_TOKENS)
    cols = ", ".join(f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END AS {c}" for c in EXPORT_COLUMNS[table])
    return f"SELECT {cols} FROM {table}"


def parsed_date(c: str, formats: tuple[str, ...] = ("yyyyMMdd", "M/d/yyyy", "yyyy-MM-dd")) -> str:
    """Text to DATE trying each format in turn, as ``parse_date`` does."""
    shapes = {
        "yyyyMMdd": ("[0-9]{8}", "%Y%m%d"),
        "M/d/yyyy": ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
        "yyyy-MM-dd": ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    }
    whens = " ".join(
        f"WHEN regexp_full_match({c}, '{shapes[f][0]}') THEN CAST(try_strptime({c}, '{shapes[f][1]}') AS DATE)"
        for f in formats
    )
    return f"(CASE {whens} END)"


# Eligible cases on 2019-07-01 with a six-month window.

# Eligible people on 2019-07-01 with a six-month window.

# The sampling frame on 2019-07-01 with a six-month window.

# The cleaned frame on 2019-07-01 with a six-month window.
