"""Data-quality checks on the raw exports: defects, keys, profiles, dates, orphans.

These read the exports as they are (no load rule unless stated), because their job
is to show what the load rule and the cleaning will have to deal with.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewise.config import NULL_TOKENS
from casewise.functions.dates import FORMAT_SHAPES
from casewise.functions.text import null_if_token

LATIN_1 = "ISO-8859-1"


def line_text(line: str | Column = "line") -> Column:
    """Latin-1 bytes as text, one trailing carriage return removed."""
    text = F.decode(F.col(line) if isinstance(line, str) else line, LATIN_1)
    return F.regexp_replace(text, r"\r\z", "")


# Quoting rules of the name export, as regular expressions over one line's text.
DEFECT_PATTERNS: dict[str, str] = {
    "junk_code": r'(^|,)"[^0-9YV]"(,|\z)',
    "stray_quote": r'[^,"]"[^,"]',
    "stray_quote_text": r"""[a-z0-9.';:!@#$%^&*()]"[a-z0-9.';:!@#$%^&*()]""",
}


def find_export_defects(lines: DataFrame) -> DataFrame:
    """One row per export line and quoting rule it breaks."""
    text = F.col("line_text")
    rules = {
        "no_leading_quote": (text != "") & ~text.startswith('"'),
        "lone_quote": text == '"',
        "backslash_field": text.endswith('"\\"'),
        **{name: text.rlike(pattern) for name, pattern in DEFECT_PATTERNS.items()},
    }
    flagged = lines.select("line_id", "file_name", "line_no", line_text().alias("line_text")).withColumn(
        "_rules", F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in rules.items()]))
    )
    return flagged.select("line_id", "file_name", "line_no", "line_text", F.explode("_rules").alias("rule"))


def blank_junk_fields(cases: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """In ``columns``, a one-character value that is not a digit, 'Y' or 'V' becomes ''."""
    def fixed(c: str) -> Column:
        v = F.col(c)
        return F.when((F.length(v) == 1) & ~v.rlike("^[0-9YV]$"), F.lit("")).otherwise(v).alias(c)

    out = cases.select(*[fixed(c) if c in columns else F.col(c) for c in cases.columns])
    return out.select(*keep) if keep else out


def case_key_violations(raw_cases: DataFrame, key: str = "cas_file_number") -> DataFrame:
    """Key values that are NULL or occur on more than one row, with row and version counts."""
    versions = raw_cases.groupBy(*raw_cases.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(key).agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_key.filter(F.col(key).isNull() | (F.col("rows") > 1)).select(
        key,
        "rows",
        "versions",
        F.when(F.col(key).isNull(), F.lit("null key"))
        .when(F.col("versions") == 1, F.lit("repeated row"))
        .otherwise(F.lit("conflicting versions"))
        .alias("kind"),
    )


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def column_quality(raw: DataFrame, table: str) -> DataFrame:
    """Per text column of one raw table: NULLs, tokens, padding, lower case, distinct values."""
    cols = text_columns(raw)
    long = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols])).alias("_kv")
    ).select("_kv.column_name", "_kv.v")
    v = F.col("v")
    token = v.isin("", " ", "00000000")
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(v.isNull(), 1)).alias("nulls"),
        F.count(F.when(v == "", 1)).alias("empties"),
        F.count(F.when(v == " ", 1)).alias("spaces"),
        F.count(F.when(v == "00000000", 1)).alias("zero_dates"),
        F.count(F.when(~token & (v.startswith(" ") | v.endswith(" ")), 1)).alias("padded"),
        F.count(F.when(v.rlike(r"\p{Ll}"), 1)).alias("lower_case"),
        F.count_distinct(v).alias("distinct_values"),
    ).select(F.lit(table).alias("table_name"), "*")


def export_quality_profile(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [column_quality(df, name) for name, df in raw_tables.items()])


# Date columns of each export.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "case_files": ("cas_open_date", "cas_closed_date", "cas_entry_date"),
    "name_records": ("nam_dob",),
    "dispositions": ("dsp_date",),
    "sentences": ("snt_date",),
    "case_events": ("evt_event_date",),
    "case_results": ("res_date",),
    "addresses": ("adr_date",),
}


def date_format(c: Column) -> Column:
    """The one format class of a raw date value: null, token, a valid format, or invalid."""
    out = F.when(c.isNull(), F.lit("null")).when(c.isin(*NULL_TOKENS), F.lit("token"))
    for fmt, shape in FORMAT_SHAPES.items():
        out = out.when(c.rlike(shape) & F.try_to_date(c, fmt).isNotNull(), F.lit(fmt))
    return out.otherwise(F.lit("invalid"))


def date_values(raw_tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] = DATE_COLUMNS) -> DataFrame:
    """(table_name, column_name, value, format) for every date cell of the exports."""
    parts = []
    for table, cols in columns.items():
        df = raw_tables[table]
        parts.append(
            df.select(
                F.explode(
                    F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
                ).alias("_kv")
            ).select(F.lit(table).alias("table_name"), "_kv.column_name", "_kv.value")
        )
    return reduce(DataFrame.unionByName, parts).withColumn("format", date_format(F.col("value")))


def invalid_dates(raw_tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] = DATE_COLUMNS) -> DataFrame:
    """Rows with an invalid date, once for each such date: table, column, value and the whole row as JSON."""
    parts = []
    for table, cols in columns.items():
        df = raw_tables[table]
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
        invalid = F.filter(cells, lambda cell: date_format(cell["value"]) == "invalid")
        parts.append(
            df.select("*", F.explode(invalid).alias("_cell")).select(
                F.lit(table).alias("table_name"), "_cell.column_name", "_cell.value", F.to_json(F.struct(*df.columns)).alias("row")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def date_parse_audit(values: DataFrame) -> DataFrame:
    return values.groupBy("table_name", "column_name", "format").agg(F.count(F.lit(1)).alias("rows"))


# References from child tables to their parents: (table, column) -> (parent table, key).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("dispositions", "dsp_file_number", "case_files", "cas_file_number"),
    ("sentences", "snt_file_number", "case_files", "cas_file_number"),
    ("case_events", "evt_file_number", "case_files", "cas_file_number"),
    ("case_results", "res_file_number", "case_files", "cas_file_number"),
    ("addresses", "adr_file_number", "case_files", "cas_file_number"),
    ("addresses", "adr_nameid", "name_records", "nam_nameid"),
    ("case_files", "cas_clientid", "name_records", "nam_nameid"),
    ("case_files", "cas_aliasid", "name_records", "nam_nameid"),
)


ROWS_PER_TASK = 1_000_000


def orphan_records(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Reference values (raw text) with no parent row, and how many rows carry each.

    References and keys meet in one aggregation by parent table and value. It gets more tasks
    as the tables grow, so that a task's memory doesn't grow.
    """
    parts = []
    for table, column, parent, _ in REFERENCES:
        value = F.col(column)
        refs = raw_tables[table].filter(value.isNotNull() & ~value.isin(*NULL_TOKENS))
        parts.append(refs.select(F.lit(parent).alias("parent"), value.alias("value"), F.lit(column).alias("column_name")))
    for parent, key in sorted({reference[2:] for reference in REFERENCES}):
        keys = raw_tables[parent].filter(F.col(key).isNotNull())
        parts.append(keys.select(F.lit(parent).alias("parent"), F.col(key).alias("value"), F.lit(None).cast("string").alias("column_name")))
    rows = reduce(DataFrame.unionByName, parts)
    n_tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // ROWS_PER_TASK))
    columns = [column for _, column, _, _ in REFERENCES]
    values = rows.repartition(n_tasks, "parent", "value").groupBy("parent", "value").agg(
        F.count_if(F.col("column_name").isNull()).alias("_keys"), *(F.count_if(F.col("column_name") == c).alias(c) for c in columns)
    )
    counts = F.array(*(F.struct(F.lit(c).alias("column_name"), "value", F.col(c).alias("rows")) for c in columns))
    return values.where("_keys = 0").select(F.inline(F.filter(counts, lambda count: count["rows"] > 0)))


def unmatched_trials(trials: DataFrame, cases: DataFrame) -> DataFrame:
    """Trial-log rows matching no case indictment or docket, counted per (indictment, docket)."""
    indictments = cases.select(F.col("cas_indictment").alias("indictment")).filter(F.col("indictment").isNotNull()).distinct()
    dockets = cases.select(F.col("cas_docket").alias("docket")).filter(F.col("docket").isNotNull()).distinct()
    rows = trials.select(null_if_token("indictment").alias("indictment"), null_if_token("docket").alias("docket"))
    unmatched = rows.join(indictments, "indictment", "left_anti").join(dockets, "docket", "left_anti")
    return unmatched.groupBy("indictment", "docket").agg(F.count(F.lit(1)).alias("rows"))
