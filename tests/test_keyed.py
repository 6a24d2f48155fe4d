"""Keyed merges rewrite only the buckets they touch."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from casewise.sources.batches import BatchTable
from casewise.sources.keyed import KeyedTable, upsert_batches


def files_by_bucket(root):
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if "_bucket=" in folder and name.endswith(".parquet"):
                found.setdefault(int(folder.rsplit("=", 1)[1]), set()).add(os.path.join(folder, name))
    return found


def test_a_small_batch_leaves_other_buckets_alone(spark, tmp_path):
    schema = T.StructType.fromDDL("id string, value string")
    table = KeyedTable(spark, str(tmp_path / "table"), schema, "id", n_buckets=16)
    quarantine = BatchTable(spark, "quarantine", str(tmp_path / "quarantine"))
    first = spark.createDataFrame([(str(n), "old") for n in range(200)], schema)
    second = spark.createDataFrame([("7", "new"), ("7", "new"), ("1000", "new"), ("8", "a"), ("8", "b")], schema)
    upsert_batches(table, [("1", first)], quarantine)
    before = files_by_bucket(tmp_path / "table")
    merged = upsert_batches(table, [("1", first), ("2", second)], quarantine)
    want = {str(n): "old" for n in range(200)} | {"7": "new", "1000": "new"}
    assert sorted(map(tuple, merged.collect())) == sorted(want.items())
    touched = set(table.buckets_of(second.where("id in ('7', '1000')")))
    after = files_by_bucket(tmp_path / "table")
    assert {b for b in after if after[b] != before.get(b)} == touched and len(touched) <= 2
    again = upsert_batches(table, [("1", first), ("2", second)], quarantine)
    assert files_by_bucket(tmp_path / "table") == after and again.count() == 201
    _, folder = quarantine.ledger()[-1]
    assert sorted(map(tuple, spark.read.parquet(folder).collect())) == [("8", "a"), ("8", "b")]
