"""Loading exports: the load rule, declared columns, CSV exports and catalog tables."""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from casewise.session import store_table
from casewise.sources import loading, quoted_csv
from casewise.sources.tables import MissingColumnsError, Tables, conform, text_schema


def test_load_counts(spark, small_dir):
    stats = {r.table_name: r for r in loading.load_case_exports(spark, small_dir).collect()}
    t = Tables(spark, small_dir)
    for name, r in stats.items():
        assert r.row_count == t.raw(name).count()
        assert spark.table(name).count() == r.row_count
        raw = t.raw(name)
        tokens = sum(raw.filter(raw[c].isin("", " ", "00000000")).count() for c in raw.columns)
        assert r.token_cells == tokens


def test_missing_column_fails(spark):
    df = spark.createDataFrame([("1",)], "cas_file_number string")
    with pytest.raises(MissingColumnsError):
        conform(df, text_schema("case_files"), "case_files")


def test_csv_round_trip(spark, small_dir):
    # Made-up export text: Latin-1 names, a quoted comma, a doubled quote and unknown tokens.
    folder = tempfile.mkdtemp(prefix="csv-")
    cols = ["indictment", "docket"]
    lines = ['"indictment","docket"', '"1234-2017","2017NY000001"', '"","2017NY0000,2"', '"12""3","00000000"']
    with open(os.path.join(folder, "trial_list.csv"), "wb") as f:
        f.write(("\n".join(lines) + "\n").encode("latin-1"))
    df = loading.read_raw_csv(spark, os.path.join(folder, "trial_list.csv"), "trial_list")
    assert df.columns == cols
    assert set(tuple(r) for r in df.collect()) == {
        ("1234-2017", "2017NY000001"), (None, "2017NY0000,2"), ('12"3', None)
    }


def test_stored_table_survives_a_failed_write(spark):
    store_table(spark.range(3), "kept_table")
    with pytest.raises(Exception):
        store_table(spark.range(5).select(F.raise_error(F.lit("stopped")).cast("long").alias("id")), "kept_table")
    assert spark.table("kept_table").count() == 3
    old = spark.table("kept_table")
    assert store_table(old.union(old), "kept_table").count() == 6
    assert store_table(spark.range(2).select(F.lit("x").alias("other")), "kept_table").columns == ["other"]


def test_one_file_read_by_many_tasks_equals_one_task(spark, tmp_path):
    # Made-up values with line breaks, quotes and commas, some longer than a byte range.
    random.seed(1)
    value = lambda n: "".join(random.choices(["a", "\u00e9", " ", ",", '""', "\n", "\r\n"], k=n))
    rows = [[str(n), value(random.choice([0, 3, 10, 60])), value(3)] for n in range(400)]
    rows[200][1] = value(3000)
    text = "".join(",".join(f'"{v}"' for v in row) + "\r\n" for row in [["id", "no te", "x"], *rows])
    (tmp_path / "large.csv").write_bytes(text.encode("latin-1"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    want = spark.read.csv(str(tmp_path / "large.csv"), header=True, multiLine=True, escape='"', encoding="ISO-8859-1")
    want = sorted(map(repr, want.collect()))
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
        assert quoted_csv.csv_lines(spark, str(tmp_path / "large.csv"), "ISO-8859-1").rdd.getNumPartitions() > 8
        found = quoted_csv.read_quoted_csv(spark, str(tmp_path / "large.csv"))
        assert sorted(map(repr, found.collect())) == want and len(want) == 400
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_lines_are_joined_again_only_for_values_across_ranges(spark, tmp_path, monkeypatch):
    # Made-up rows: many byte ranges, none of which begins or ends within a quoted value.
    (tmp_path / "plain.csv").write_text("".join(f'"{n}","x"\n' for n in ["id", *range(900)]))
    seen, join_lines = spark.sparkContext.accumulator(0), quoted_csv.join_lines

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(quoted_csv, "join_lines", lambda batches: join_lines(counted(batches)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
        found = quoted_csv.read_quoted_csv(spark, str(tmp_path / "plain.csv"))
        assert sorted(int(row[0]) for row in found.collect()) == list(range(900))
        assert seen.value == 901
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_only_records_across_ranges_come_in_pieces():
    # Made-up lines: two ranges of one file, the second of which begins inside a quoted value.
    lines = [(1, 0, False, False, "id,x"), (1, 0, False, False, "1,a"), (1, 0, False, True, '2,"b'), (1, 90, True, False, "c"), (1, 90, True, True, 'd"'), (1, 90, True, False, "3,e")]
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part)], names=list("nribt")) for part in (lines[:4], lines[4:])]
    found = [tuple(row.values()) for batch in quoted_csv.join_lines(iter(batches)) for row in batch.to_pylist()]
    assert found == [
        (1, 0, True, True, True, "id,x"), (1, 0, True, True, False, "1,a"), (1, 0, True, False, False, '2,"b'),
        (1, 90, False, True, False, 'c\nd"'), (1, 90, True, True, False, "3,e"),
    ]
