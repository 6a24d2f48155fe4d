"""The prefix trie of conversations: what they share from their first turn on.

The trie is built as a burst trie. Every conversation is a sequence of turn ids. Containers
hold the sequences that start alike, and begin with one container for the whole table. A
container with too many sequences bursts: it becomes a node of the trie's head, and its
sequences move on to containers by their next turn. The containers that are left are small.
They are dealt over the tasks, sorted, and swept into nodes: neighbours in sorted order
share the longest prefixes, so one pass with a stack finds every node and counts below it.
The nodes of the head get their counts from the containers below them.

Turn ids are digests of role and text, so texts are read once and never moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.session import reliable_checkpoint

CONTAINER_SEQUENCES = 1000
BROADCAST_ROWS = 100_000
ID_CHARS = 32

NODE_DDL = (
    "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long, sequence string, above string"
)
NODE_NAMES = [part.split()[0] for part in NODE_DDL.split(", ")]


def conversation_sequences(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Each conversation as its turn ids in order, joined to a ``path``, with the characters of each turn.

    Turns follow ``turn_column``, a null turn first; ties are ordered by their ids. Null
    roles and texts count as empty, and repeated rows are repeated turns. Conversations
    that only ``conversations`` names have no turn. Rows without a conversation id are one
    conversation, whose id stays null. A conversation becomes one row of 40 bytes a turn.

    Returns (conv_id, path, chars, sequence: a short name of the path).
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_column, text_column))
    turn_id = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    turn = F.struct(F.col(turn_column).alias("turn"), turn_id.alias("id"), F.length(text).cast("long").alias("chars"))
    rows = turns.select(F.col(id_column).cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_column).cast("long").alias("conv_id")), allowMissingColumns=True)
    held = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    path = F.array_join(F.transform("turns", lambda t: t["id"]), "")
    return held.select("conv_id", path.alias("path"), F.transform("turns", lambda t: t["chars"]).alias("chars"), F.md5(path).alias("sequence"))


def _prefix(depth: int | Column) -> Column:
    return F.substring("path", F.lit(1), F.lit(ID_CHARS) * depth)


def _small(table: DataFrame) -> DataFrame:
    """The table, sent to every task if it is small; else Spark joins it by its keys."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def burst(sequences: DataFrame, container_sequences: int) -> tuple[DataFrame, DataFrame]:
    """(sequences with the depth of their container, nodes of the head), bursting level by level."""
    moving, settled, heads, depth = sequences.withColumn("parent_conv_id", F.lit(None).cast("long")), [], [], 0
    while True:
        sizes = moving.groupBy(_prefix(depth).alias("head")).agg(
            F.count("*").alias("n_sequences"),
            F.sum("n_convs").alias("n_convs"),
            F.min("conv_id").alias("conv_id"),
            F.min("parent_conv_id").alias("parent_conv_id"),
            F.max(F.get("chars", F.lit(depth - 1)) if depth else F.lit(0).cast("long")).alias("last_chars"),
            F.max(F.when(F.length("path") == ID_CHARS * depth, F.col("sequence"))).alias("sequence"),
        )
        crowded = reliable_checkpoint(sizes.where(F.col("n_sequences") > (container_sequences if depth else 0)))
        heads.append(crowded.withColumn("depth", F.lit(depth)))
        if crowded.isEmpty():
            settled.append(moving.withColumn("container", F.lit(depth)))
            return reduce(DataFrame.unionByName, settled), reduce(DataFrame.unionByName, heads)
        parents = _small(crowded.select("head", F.col("conv_id").alias("next_parent")))
        placed = moving.withColumn("head", _prefix(depth))
        settled.append(placed.join(parents, "head", "left_anti").drop("head").withColumn("container", F.lit(depth)))
        onward = placed.where(F.length("path") > ID_CHARS * depth).join(parents, "head")
        moving = reliable_checkpoint(onward.drop("head", "parent_conv_id").withColumnRenamed("next_parent", "parent_conv_id"))
        depth += 1


def _smaller(one: int | None, other: int | None) -> int | None:
    return min((n for n in (one, other) if n is not None), default=None)


class Sweep:
    """Turns the sorted sequences of one container into its nodes."""

    def __init__(self, container: int, path: str, parent: int | None):
        self.container, self.parent = container, parent
        self.head = path[: ID_CHARS * container]
        self.path, self.open, self.nodes = "", [], []

    def _close(self, depth: int) -> None:
        """Finish the nodes below ``depth`` and add what they count to the nodes above them."""
        while self.open and self.open[-1]["depth"] > depth:
            node = self.open.pop()
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_chars"] += (node["n_convs"] - 1) * node.pop("last_chars")
            if self.open:
                above = self.open[-1]
                above["n_children"] += 1
                above["conv_id"] = _smaller(above["conv_id"], node["conv_id"])
                for name in ("n_convs", "n_leaves", "saved_chars"):
                    above[name] += node[name]

    def add(self, path: str, chars: list[int], n_convs: int, conv_id: int, sequence: str) -> None:
        shared = self.container - 1
        while self.open and shared < self.open[-1]["depth"] and path.startswith(self.path[: ID_CHARS * (shared + 1)]):
            shared += 1
        self._close(shared)
        for depth in range(shared + 1, len(chars) + 1):
            above = self.open[-1] if self.open else None
            counts = dict.fromkeys(("n_convs", "n_children", "n_leaves", "saved_chars"), 0)
            self.open.append(counts | {"conv_id": conv_id, "depth": depth, "above": above, "sequence": None, "last_chars": chars[depth - 1]})
            self.nodes.append(self.open[-1])
        self.open[-1]["n_convs"] += n_convs
        self.open[-1]["sequence"] = sequence
        self.path = path

    def finish(self) -> Iterator[dict]:
        """All nodes; the container's first one names the node of the head above it."""
        self._close(-1)
        for node in self.nodes:
            above = node["above"]
            yield node | ({"parent_conv_id": above["conv_id"], "above": None} if above else {"parent_conv_id": self.parent, "above": self.head[:-ID_CHARS]})


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.string(), pa.string()]

    def table(nodes: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([n[c] for n in nodes], t) for c, t in zip(NODE_NAMES, types)], NODE_NAMES)

    sweep, done = None, []
    for batch in batches:
        for container, parent, path, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if sweep is None or container != sweep.container or not path.startswith(sweep.head):
                done += sweep.finish() if sweep else []
                sweep = Sweep(container, path, parent)
            sweep.add(path, *row)
        yield table(done)
        done = []
    yield table([*done, *(sweep.finish() if sweep else [])])


def prefix_trie(sequences: DataFrame, container_sequences: int = CONTAINER_SEQUENCES) -> DataFrame:
    """The nodes of the trie of ``sequences``, as ``conversation_sequences`` gives them.

    Each distinct beginning of a conversation is a node, the empty one (depth 0) included.
    Conversations that are equal throughout are counted once, however many there are. An
    empty table gives no node. Rounds of bursting are as many as the turns that more than
    ``container_sequences`` different conversations share.

    Returns (conv_id: smallest one that begins so, depth, parent_conv_id, n_convs,
    n_children, n_leaves: childless nodes at or below the node, saved_chars: characters that
    a cache of prefixes saves at or below it, sequence: of the conversations that end here).
    """
    distinct = sequences.groupBy("path").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("chars").alias("chars"), F.first("sequence").alias("sequence")
    )
    containers, heads = burst(reliable_checkpoint(distinct), container_sequences)
    columns = ["container", "parent_conv_id", "path", "chars", "n_convs", "conv_id", "sequence"]
    dealt = containers.select(*columns, _prefix(F.col("container")).alias("head")).repartition("head")
    swept = reliable_checkpoint(dealt.sortWithinPartitions("path").select(*columns).mapInArrow(_sweep, NODE_DDL))

    tops = swept.where("above is not null").groupBy(F.col("above").alias("head"))
    below = tops.agg(F.count("*").alias("tops"), F.sum("n_leaves").alias("leaves"), F.sum("saved_chars").alias("saved"))
    heads = heads.join(below, "head", "left").withColumn("saved", F.coalesce("saved", F.lit(0)) + (F.col("n_convs") - 1) * F.col("last_chars"))
    ancestors = heads.select("leaves", "saved", F.col("depth").alias("from"), F.col("head").alias("path"), F.explode(F.sequence(F.lit(0), "depth")).alias("to"))
    ancestors = ancestors.withColumn("head", _prefix(F.col("to"))).groupBy("head")
    totals = ancestors.agg(
        F.sum("leaves").alias("all_leaves"), F.sum("saved").alias("all_saved"), F.count_if(F.col("from") == F.col("to") + 1).alias("head_children")
    )
    top_nodes = heads.join(totals, "head").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        (F.coalesce("tops", F.lit(0)) + F.col("head_children")).alias("n_children"),
        F.coalesce("all_leaves", F.lit(1)).alias("n_leaves"),
        F.col("all_saved").alias("saved_chars"),
        "sequence",
    )
    return top_nodes.unionByName(swept.drop("above"))
