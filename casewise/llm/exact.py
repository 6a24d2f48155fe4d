"""Exact duplicates of documents by Grace hash deduplication.

Documents are compared by their complete text without white space. Each task first compares
the documents it reads. The first of every set of equal texts, its leader, is written to
spill files in the shared checkpoint folder and dealt into buckets by a hash of its text.
A bucket that fits into memory goes through one table, which decides everything in it. A
larger bucket is cut into parts that fit; each part keeps one leader for each text, and the
leaders that are left are dealt anew, by another hash, at the next level. Copies of one
text can't be told apart by any hash, but each level halves their number at least.

The table is a Python dictionary with the complete texts as keys: it uses open addressing,
and compares whole keys when their hashes agree.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.session import checkpoint_dir

TABLE_BYTES = 32 << 20
BLANKS = b" \t\n\x0b\x0c\r"
TABLE_ROWS = 200_000

#: The group of equal texts so far: its rows, and length, id and number of the row that stays.
GROUP = pa.struct([("size", pa.int64()), ("chars", pa.int64()), ("id", pa.int64()), ("node", pa.int64())])
ROWS = pa.schema([("node", pa.int64()), ("leader", pa.int64()), ("group", GROUP), ("text", pa.binary())])
ROWS_DDL = "node long, leader long, group struct<size: long, chars: long, id: long, node: long>, text binary"


def _better(one: dict, other: dict) -> dict:
    """The row that stays: most characters, then smallest id (none last), then first read."""
    order = lambda g: (-g["chars"], g["id"] is None, g["id"] or 0, g["node"])
    return min(one, other, key=order)


class ContentTable:
    """Rows with their complete texts; equal texts share one group, led by the first row."""

    def __init__(self) -> None:
        self.places: dict[bytes, int] = {}
        self.groups: list[dict] = []
        self.leaders: list[int] = []
        self.rows: list[tuple[int, int]] = []
        self.n_bytes = 0

    def add(self, node: int, group: dict, text: bytes) -> None:
        place = self.places.setdefault(text, len(self.groups))
        if place == len(self.groups):
            self.groups.append(group)
            self.leaders.append(node)
            self.n_bytes += len(text)
        else:
            before = self.groups[place]
            self.groups[place] = _better(before, group) | {"size": before["size"] + group["size"]}
        self.rows.append((node, place))

    def result(self, with_texts: bool) -> pa.RecordBatch:
        """Every row with its leader and group; leaders carry their text when it is needed again."""
        texts = list(self.places) if with_texts else []
        led = [texts[place] if with_texts and self.leaders[place] == node else None for node, place in self.rows]
        nodes = [node for node, _ in self.rows]
        leaders = [self.leaders[place] for _, place in self.rows]
        groups = [self.groups[place] for _, place in self.rows]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((nodes, leaders, groups, led), ROWS)], schema=ROWS)


def _spill(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _compare_while_reading(docs: DataFrame, table_bytes: int) -> DataFrame:
    """The first level: each task compares what it reads, one full table after the other."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(table: ContentTable) -> pa.RecordBatch:
            done = table.result(with_texts=True)
            digests = {place: hashlib.sha256(text).hexdigest() for text, place in table.places.items()}
            ids = pa.array([ids_of[node] for node, _ in table.rows], pa.int64())
            return pa.RecordBatch.from_arrays([*done.columns, ids, pa.array([digests[p] for _, p in table.rows])], [*ROWS.names, "id", "digest"])

        table, ids_of = ContentTable(), {}
        for batch in batches:
            for node, doc_id, chars, text in zip(*(column.to_pylist() for column in batch.columns)):
                ids_of[node] = doc_id
                table.add(node, {"size": 1, "chars": chars, "id": doc_id, "node": node}, (text or b"").translate(None, BLANKS))
                if table.n_bytes > table_bytes or len(table.rows) >= TABLE_ROWS:
                    yield finished(table)
                    table, ids_of = ContentTable(), {}
        if table.rows:
            yield finished(table)

    return docs.mapInArrow(compare, f"{ROWS_DDL}, id long, digest string")


def _compare_bucket(rows: pa.Table) -> pa.Table:
    table = ContentTable()
    for node, group, text in zip(*(rows.column(c).to_pylist() for c in ("node", "group", "text"))):
        table.add(node, group, text)
    return pa.Table.from_batches([table.result(with_texts=rows.column("parts")[0].as_py() > 1)])


def _deal(leaders: DataFrame, level: int, table_bytes: int) -> tuple[DataFrame, bool]:
    """Leaders with a bucket and the number of parts it is cut into; and whether any bucket is cut."""
    total = leaders.agg(F.sum("n_bytes")).first()[0] or 0
    n_buckets = max(int(leaders.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * total // table_bytes)
    dealt = leaders.withColumn("bucket", F.pmod(F.xxhash64("key", F.lit(level)), F.lit(n_buckets)))
    parts = F.least(F.ceil(F.sum("n_bytes") / table_bytes), F.floor(F.count("*") / 2))
    large = dealt.groupBy("bucket").agg(parts.alias("parts")).where("parts > 1")
    if large.isEmpty():
        return dealt.withColumn("parts", F.lit(1).cast("long")), False
    return dealt.join(large, "bucket", "left").withColumn("parts", F.coalesce("parts", F.lit(1)).cast("long")), True


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Each document with the one of its group of equal texts that stays.

    Texts are equal when they are identical without spaces, tabs and line breaks. The
    document with the most characters stays, then the one with the smallest id. Null texts
    count as empty. Repeated rows are copies of each other, of which one stays; rows without
    an id stay last. An empty table gives no row. Only the two named columns are read. A
    table in memory holds ``table_bytes`` of text, or two documents if these are longer.

    Returns (id_column, keep_id, group_size, kept, text_sha256: of the text without white space).
    """
    folder = f"{checkpoint_dir(docs.sparkSession)}/exact-{uuid.uuid4().hex}"
    text = F.col(text_column).cast("string")
    chosen = docs.select(
        F.monotonically_increasing_id().alias("node"),
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(F.length(text), F.lit(0)).cast("long").alias("chars"),
        text.cast("binary").alias("text"),
    )
    measures = {"key": F.xxhash64("text"), "n_bytes": F.octet_length("text").cast("long")}
    first = _spill(_compare_while_reading(chosen, table_bytes).withColumns(measures), f"{folder}/0")
    leaders, levels, cut = first.where("text is not null"), [], True
    while cut:
        dealt, cut = _deal(leaders, len(levels) + 1, table_bytes)
        part = F.pmod(F.xxhash64("node"), F.col("parts")).alias("part")
        compared = dealt.select("node", "group", "text", "bucket", "parts", part).groupBy("bucket", "part").applyInArrow(_compare_bucket, ROWS_DDL)
        if cut:
            compared = _spill(compared.withColumns(measures), f"{folder}/{len(levels) + 1}")
            leaders = compared.where("text is not null")
        levels.append(compared)

    answers = levels.pop().select("node", "group")
    for compared in reversed(levels):
        later = answers.select(F.col("node").alias("leader"), F.col("group").alias("later"))
        answers = compared.join(later, "leader", "left").select("node", F.coalesce("later", "group").alias("group"))
    found = first.select("node", "id", "digest", "leader").join(answers.select(F.col("node").alias("leader"), "group"), "leader")
    return found.select(
        F.col("id").alias(id_column),
        F.col("group.id").alias("keep_id"),
        F.col("group.size").alias("group_size"),
        (F.col("node") == F.col("group.node")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
