"""Reading large CSV files with line breaks inside quoted values by many tasks.

A line starts a record unless a quoted value is open at its start, that is, unless the quotes
before it in its file are odd in number. Each task reads one byte range of a file and counts
its quotes; the ranges' totals, a small table, tell every range whether it begins inside a
value. The task that reads a range then joins its lines to records as they come. Only records
that cross from one range into the next are put together afterwards, from one piece a range.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RANGE = ["file", "range"]
PIECES = pa.schema([
    ("file_number", pa.int32()), ("range", pa.int64()), ("begins", pa.bool_()), ("ends", pa.bool_()),
    ("is_header", pa.bool_()), ("record", pa.string()),
])


def csv_lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Lines in file order, with their file, the byte range they were read from and their quotes."""
    text = F.regexp_replace(F.decode(F.col("value").cast("binary"), encoding), r"\r\z", "")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"), text.alias("text")
    )
    return lines.withColumn("quotes", F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit(""))))


def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records, or their pieces at the edges of a range, from (file_number, range, inside, odd, text) in order.

    ``inside`` tells whether the range begins within a quoted value, ``odd`` whether a line has
    an odd number of quotes.
    """
    place, held, inside, begins, header = (0, 0), [], False, True, False
    for batch in batches:
        found = []
        for number, start, from_inside, odd, text in zip(*(column.to_pylist() for column in batch.columns)):
            if (number, start) != place:
                if held:
                    found.append((*place, begins, False, header, "\n".join(held)))
                place, held, inside, begins, header = (number, start), [], from_inside, not from_inside, start == 0
            held.append(text)
            inside ^= odd
            if not inside:
                found.append((*place, begins, True, header, "\n".join(held)))
                held, begins, header = [], True, False
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), PIECES)], schema=PIECES)
    if held:
        last = (*place, begins, False, header, "\n".join(held))
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(last, PIECES)], schema=PIECES)


def csv_records(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """(record, is_header) for every record: its lines, joined by plain line breaks.

    The first record of each file is its header. Quotes must be balanced in each record.
    """
    lines = csv_lines(spark, path, encoding)
    earlier_ranges = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    quotes = lines.groupBy(*RANGE).agg(F.sum("quotes").alias("quotes"))
    before = F.coalesce(F.sum("quotes").over(earlier_ranges), F.lit(0))
    ranges = quotes.select(
        *RANGE,
        (before % 2 == 1).alias("inside"),
        ((before + F.col("quotes")) % 2 == 1).alias("stays_open"),
        F.dense_rank().over(Window.orderBy("file")).alias("file_number"),
    )

    def pieces_of(chosen: DataFrame) -> DataFrame:
        placed = lines.join(F.broadcast(chosen), RANGE)
        return placed.select("file_number", "range", "inside", (F.col("quotes") % 2 == 1).alias("odd"), "text").mapInArrow(
            join_lines, "file_number int, range long, begins boolean, ends boolean, is_header boolean, record string"
        )

    whole = F.col("begins") & F.col("ends")
    upto = Window.partitionBy("file_number").orderBy("range", "begins").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Only ranges that begin or end within a value hold pieces. Where there are none, the lines are not read again.
    at_edges = pieces_of(ranges.where("inside or stays_open")).where(~whole)
    crossing = at_edges.withColumn("number", F.sum(F.col("begins").cast("int")).over(upto))
    parts = F.sort_array(F.collect_list(F.struct("range", "record")))
    joined = crossing.groupBy("file_number", "number").agg(parts.alias("parts"), F.max("is_header").alias("is_header"))
    record = F.array_join(F.transform("parts", lambda part: part["record"]), "\n").alias("record")
    return pieces_of(ranges).where(whole).select("record", "is_header").unionByName(joined.select(record, "is_header"))


def read_quoted_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """A CSV file, or a folder of them with equal headers, with all columns as text."""
    options = {"quote": '"', "escape": '"'}
    names = spark.read.options(header=True, multiLine=True, encoding=encoding, **options).csv(path).columns
    schema = ", ".join("`{}` string".format(name.replace("`", "``")) for name in names)
    rows = csv_records(spark, path, encoding).where("not is_header and record <> ''")
    return rows.select(F.from_csv("record", schema, options).alias("row")).select("row.*")
