"""A stored table in buckets by key, of which an update rewrites only the buckets it touches.

Every update writes the new contents of its buckets to a folder of its own and then adds a
line to the ledger, which says for each bucket where its current contents are. An update
that stopped halfway has no line and is invisible. Contents that later updates replaced stay
on disk for jobs that still read them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewise.sources.batches import BatchTable

LEDGER = "seq long, update_id string, folder string, touched array<int>, filled array<int>"


class KeyedTable:
    """Rows of one schema in ``n_buckets`` buckets by the hash of the column ``key``.

    Choose the number of buckets once, so that one bucket suits one writing task.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, n_buckets: int = 32):
        self.spark, self.root, self.schema, self.key, self.n_buckets = spark, root, schema, key, n_buckets

    def _ledger(self) -> list:
        try:
            return sorted(self.spark.read.schema(LEDGER).parquet(f"{self.root}/_ledger").collect(), key=lambda r: r["seq"])
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def done(self) -> set[str]:
        """Ids of the updates that are complete."""
        return {r["update_id"] for r in self._ledger()}

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.n_buckets)).cast("int")

    def buckets_of(self, keys: DataFrame) -> list[int]:
        return sorted(r[0] for r in keys.select(self.bucket()).distinct().collect())

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Current rows, of all buckets or of those given."""
        places: dict[int, str | None] = {}
        for entry in self._ledger():
            places.update({b: f"{entry['folder']}/_bucket={b}" if b in entry["filled"] else None for b in entry["touched"]})
        wanted = places if buckets is None else buckets
        paths = [places[b] for b in wanted if places.get(b)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def update(self, keys: DataFrame, change: Callable[[DataFrame], DataFrame], update_id: str | None = None) -> None:
        """Replace the buckets of ``keys`` by what ``change`` makes of their current rows."""
        touched = self.buckets_of(keys)
        if touched:
            folder = f"{self.root}/{uuid.uuid4().hex}"
            rows = change(self.read(touched)).select(*self.schema.fieldNames()).withColumn("_bucket", self.bucket())
            rows.repartition("_bucket").write.partitionBy("_bucket").parquet(folder)
            filled = self._filled(folder)
        else:
            folder, filled = "", []
        entry = (len(self._ledger()), update_id or uuid.uuid4().hex, folder, touched, filled)
        self.spark.createDataFrame([entry], LEDGER).coalesce(1).write.mode("append").parquet(f"{self.root}/_ledger")

    def _filled(self, folder: str) -> list[int]:
        """Buckets with rows, as the names of the written folders tell."""
        schema = T.StructType([*self.schema.fields, T.StructField("_bucket", T.IntegerType())])
        written = self.spark.read.schema(schema).parquet(folder)
        return sorted(r[0] for r in written.select("_bucket").distinct().collect())


def upsert_batches(table: KeyedTable, batches: Iterable[tuple[str, DataFrame]], quarantine: BatchTable) -> DataFrame:
    """Merge each batch not yet merged, in order, and return the current table.

    A row of a batch replaces the rows of its key or is added. A key with two or more
    distinct rows inside one batch changes nothing; its rows go to ``quarantine``.
    """
    done = table.done()
    for batch_id, batch in batches:
        if batch_id in done:
            continue
        rows = batch.select(*table.schema.fieldNames()).distinct()
        versions = rows.groupBy(table.key).agg(F.count("*").alias("_versions"))
        incoming = rows.join(versions.where("_versions = 1"), table.key, "left_semi")
        if batch_id not in quarantine.done():
            folder = os.path.join(quarantine.root, uuid.uuid4().hex)
            rows.join(versions.where("_versions > 1"), table.key, "left_semi").write.parquet(folder)
            quarantine.record(batch_id, folder)
        table.update(incoming, lambda now: now.join(incoming, table.key, "left_anti").unionByName(incoming), batch_id)
        done.add(batch_id)
    return table.read()
