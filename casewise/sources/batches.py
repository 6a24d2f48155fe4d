"""Restartable loading of export batches, with a ledger.

Every batch is written to its own folder and recorded in a ledger only after the
write finished. Readers see exactly the folders the ledger lists, so a batch whose
job stopped halfway is invisible and is simply written again on restart; a batch
already in the ledger is skipped.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewise.session import output_dir

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("folder", T.StringType()),
    ]
)


class BatchTable:
    """A table made of batch folders listed in a ledger, under one root folder."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.spark = spark
        self.name = name
        self.root = root or output_dir(spark, "batch_tables", name)
        self.ledger_path = os.path.join(self.root, "_ledger")

    def ledger(self) -> list[tuple[str, str]]:
        """(batch id, folder) of every recorded batch, in the order they were recorded."""
        try:
            rows = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path).collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return [(r.batch_id, r.folder) for r in sorted(rows, key=lambda r: r.seq)]

    def done(self) -> set[str]:
        return {b for b, _ in self.ledger()}

    def record(self, batch_id: str, folder: str) -> None:
        entry = self.spark.createDataFrame([(len(self.ledger()), batch_id, folder)], LEDGER_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.ledger_path)

    def folder(self, kind: str, batch_id: str) -> str:
        return os.path.join(self.root, f"{kind}={batch_id}")


def append_batches(table: BatchTable, batches: Iterable[tuple[str, DataFrame]], schema: T.StructType) -> DataFrame:
    """Append each batch not yet in the ledger; return all appended rows."""
    done = table.done()
    for batch_id, df in batches:
        if batch_id in done:
            continue
        folder = table.folder("batch", batch_id)
        df.write.mode("overwrite").parquet(folder)
        table.record(batch_id, folder)
        done.add(batch_id)
    return read_appended(table, schema)


def read_appended(table: BatchTable, schema: T.StructType) -> DataFrame:
    folders = [f for _, f in table.ledger()]
    if not folders:
        return table.spark.createDataFrame([], schema)
    return table.spark.read.schema(schema).parquet(*folders)
