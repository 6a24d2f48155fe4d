"""Parsing raw lines of the name export into records of ten text fields.

A record is a line joined to the following lines while its count of quote characters
is odd. Whether a line starts a record depends only on the parity of the quotes in
all earlier lines of its file, so the split is a prefix sum. It is computed in two
levels: within fixed blocks of line numbers (a bounded window each), and across the
blocks of a file (a small table of block totals). No file, however large, is held
in one task; only a record's own lines are gathered together. A record whose quote never
closes would run to the end of its file, so only its first line is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.config import NULL_TOKENS
from casewise.functions.text import null_if_token
from casewise.operators.quality import line_text
from casewise.session import reliable_checkpoint

NAME_EXPORT_FIELDS: tuple[str, ...] = (
    "nam_nameid", "nam_alias_link", "nam_last_name", "nam_first_name", "nam_dob", "nam_interpreter",
    "nam_race", "nam_gender", "nam_citizenship", "nam_notes",
)

# One field: quoted (two quotes stand for one) or bare (no quote, no comma).
FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
RECORD_PATTERN = rf"^{FIELD}(?:,{FIELD})*+\z"
FIELD_PATTERN = rf',("(?:[^"]++|"")*+"|[^,"]*+)'

BLOCK_LINES = 100_000


def quote_parity(text: Column) -> Column:
    return ((F.length(text) - F.length(F.regexp_replace(text, '"', ""))) % 2).cast("int")


def record_starts(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Data lines (header dropped) with ``text``, ``q`` (quote parity), ``record_line`` and ``unclosed``.

    ``record_line`` is the first line number of the record the line belongs to. Only the
    last record of a file can be ``unclosed``, and it is when the file's quotes are odd.
    """
    rows = (
        lines.filter(F.col("line_no") > 1)
        .select("file_name", "line_no", F.regexp_replace(line_text(), r" +\z", "").alias("text"))
        .withColumn("q", quote_parity(F.col("text")))
        .withColumn("block", F.floor(F.col("line_no") / block_lines))
    )
    in_block = Window.partitionBy("file_name", "block").orderBy("line_no")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = rows.groupBy("file_name", "block").agg(F.sum("q").alias("block_q"))
    in_file = Window.partitionBy("file_name")
    earlier_blocks = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("prefix_q", F.coalesce(F.sum("q").over(before), F.lit(0)))
    offsets = blocks.select(
        "file_name", "block",
        F.coalesce(F.sum("block_q").over(earlier_blocks), F.lit(0)).alias("offset_q"),
        (F.sum("block_q").over(in_file) % 2 == 1).alias("odd_file"),
    )
    starts = local.join(offsets, ["file_name", "block"]).withColumn(
        "starts", ((F.col("prefix_q") + F.col("offset_q")) % 2) == 0
    )
    last_in_block = starts.withColumn("last_start", F.max(F.when(F.col("starts"), F.col("line_no"))).over(upto))
    block_last = starts.groupBy("file_name", "block").agg(F.max(F.when(F.col("starts"), F.col("line_no"))).alias("bl"))
    carried = block_last.select(
        "file_name", "block", F.max("bl").over(earlier_blocks).alias("carried_start"), F.max("bl").over(in_file).alias("final_start")
    )
    record_line = F.coalesce(F.col("last_start"), F.col("carried_start"))
    return last_in_block.join(carried, ["file_name", "block"]).select(
        "file_name", "line_no", "text", "q",
        record_line.alias("record_line"),
        (F.col("odd_file") & (record_line == F.col("final_start"))).alias("unclosed"),
    )


def assemble_records(starts: DataFrame) -> DataFrame:
    """One row per record: file, first line, joined text, and whether its quotes are balanced.

    Of an unclosed record the text is its first line.
    """
    kept = ~F.col("unclosed") | (F.col("line_no") == F.col("record_line"))
    return starts.groupBy("file_name", F.col("record_line").alias("line_no")).agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.when(kept, F.struct("line_no", "text")))), lambda x: x["text"]), "\n"
        ).alias("record"),
        ((F.sum("q") % 2) == 0).alias("balanced"),
    )


def split_records(records: DataFrame, fields: tuple[str, ...] = NAME_EXPORT_FIELDS) -> DataFrame:
    """Records with ``fields_raw`` (array of raw field texts) and ``reason`` (NULL when valid)."""
    rec = F.col("record")
    parts = F.regexp_extract_all(F.concat(F.lit(","), rec), F.lit(FIELD_PATTERN), 1)
    well_quoted = rec.rlike(RECORD_PATTERN)
    out = records.withColumn("fields_raw", F.when(F.col("balanced") & well_quoted, parts))
    return out.withColumn(
        "reason",
        F.when(~F.col("balanced"), F.lit("unclosed quote"))
        .when(~well_quoted, F.lit("bad quoting"))
        .when(F.size("fields_raw") != len(fields), F.concat(F.lit("field count "), F.size("fields_raw").cast("string"))),
    )


def unquote(field: Column) -> Column:
    """A quoted field without its quotes, doubled quotes made single; a bare field unchanged."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def valid_records(split: DataFrame, fields: tuple[str, ...] = NAME_EXPORT_FIELDS) -> DataFrame:
    """Valid records as typed rows: file, first line and the fields, unknown tokens as NULL."""
    ok = split.filter(F.col("reason").isNull())
    return ok.select(
        "file_name",
        F.col("line_no").cast("bigint").alias("line_no"),
        *[null_if_token(unquote(F.col("fields_raw")[i]), NULL_TOKENS).alias(name) for i, name in enumerate(fields)],
    )


def quarantined_records(split: DataFrame) -> DataFrame:
    """Malformed records with file, first line, reason and the record text."""
    return split.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "record")


def parse_export_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> tuple[DataFrame, DataFrame]:
    """(valid records, quarantined records) of raw export lines."""
    split = reliable_checkpoint(split_records(assemble_records(record_starts(lines, block_lines))))
    return valid_records(split), quarantined_records(split)
