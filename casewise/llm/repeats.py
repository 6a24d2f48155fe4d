"""Removal of passages that an earlier document already holds, exact to the byte.

A passage counts as repeated when a string of ``min_bytes`` bytes also starts in a document
with a smaller id. All strings of that length get a key from their own content, the least
hash of the short substrings inside them; neighbouring strings mostly share a key and are
handled as one run. The work then needs no comparison between whole documents:

0. Later copies of a whole text go at once and take no further part.
1. Documents are dealt into blocks, and each block names its keys once.
2. Keys that only one document has are dropped. The runs behind the others are sent, once
   for each block and wording, to the bucket of their key.
3. Each bucket finds equal strings among its runs with a Burrows-Wheeler transform and
   tells every block the smallest document id that holds each string.
4. Blocks remove the bytes that strings with a smaller id cover.

A key with more than ``CROWDED`` wordings, summed over the blocks, would gather in one bucket
the many ways in which documents surround one common passage. Such runs are sent string by
string instead, to buckets chosen by the whole string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.llm.bwt import least_by_substring
from casewise.llm.rolling import MIX, among, mixed, over_windows

BLOCK_BYTES = 10_000_000
SCAN_BYTES = 1 << 18
RUN_STRINGS = 78
TRANSFORM_BYTES = 1 << 17
#: Runs held as Python objects at a time; the others of a block or bucket stay in arrays.
RUNS_AT_ONCE = 50_000
CROWDED = 1000
LAST_ID = np.iinfo(np.int64).max

KEYS_SCHEMA = "bucket int, block int, single binary, several binary, varied binary, more binary"
SHARED_SCHEMA = "block int, keys binary, crowded binary"
RUNS_SCHEMA = "bucket int, block int, keys binary, strings binary, lengths binary, least binary, greatest binary"
FIRST_SCHEMA = "block int, keys binary, split binary, digests binary, counts binary, first binary"


BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64) * MIX, np.arange(256, dtype=np.uint64))


def string_keys(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """The key of every string of ``min_bytes`` bytes, by start; never 0."""
    inner = max(1, 2 * min_bytes // 5)
    hashes = over_windows(BYTE_HASHES[data], inner, mixed)
    hashes ^= hashes >> np.uint64(32)
    least = over_windows(hashes, min_bytes - inner + 1, np.minimum)
    return least * MIX | np.uint64(1)


class Block:
    """The texts of one block as one byte array, and the runs of strings that share a key."""

    def __init__(self, table: pa.Table, told: pa.Table, min_bytes: int):
        pa.default_memory_pool().release_unused()
        text = pc.fill_null(table["text"].cast(pa.large_binary()), b"").combine_chunks()
        text = text.chunk(0) if isinstance(text, pa.ChunkedArray) else text
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        self.begins, self.ends = offsets[:-1], offsets[1:]
        self.data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
        self.ids = pc.fill_null(table["id"], LAST_ID).to_numpy()
        self.min_bytes = min_bytes
        self.is_copy = np.isin(self.ids, _joined(told, "copies", np.int64))
        found = [self._runs(lo, hi) for lo, hi in self._stretches()]
        self.starts, self.counts, self.keys = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        self.document = np.searchsorted(self.ends, self.starts, "right")
        new = ~self.is_copy[self.document]
        self.starts, self.counts, self.keys, self.document = (x[new] for x in (self.starts, self.counts, self.keys, self.document))
        self.owners = self.ids[self.document]

    def _stretches(self) -> Iterator[tuple[int, int]]:
        """Byte ranges to scan: several short documents, or a part of a long one."""
        low = high = int(self.begins[0]) if len(self.begins) else 0
        for begin, end in zip(self.begins.tolist(), self.ends.tolist()):
            if end - low > SCAN_BYTES:
                yield low, high
                yield from ((part, min(part + SCAN_BYTES, end)) for part in range(begin, end, SCAN_BYTES))
                low = end
            high = end
        yield low, high

    def _runs(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, size = self.data[low : high + self.min_bytes - 1], self.min_bytes
        if len(data) < size:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        keys = string_keys(data, size)
        ends = self.ends[np.searchsorted(self.ends, low, "right") : np.searchsorted(self.ends, high + size, "right")] - low
        across = (ends[:, None] - np.arange(1, size)).ravel()
        keys[across[(across >= 0) & (across < len(keys))]] = 0
        begins = np.flatnonzero(np.diff(keys, prepend=np.uint64(0)))
        if not len(begins):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        counts = np.diff(begins, append=len(keys))
        pieces = -(-counts // RUN_STRINGS)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begins = np.repeat(begins, pieces) + nth * RUN_STRINGS
        counts = np.minimum(np.repeat(counts, pieces) - nth * RUN_STRINGS, RUN_STRINGS)
        real = keys[begins] != 0
        return begins[real] + low, counts[real], keys[begins[real]]

    def digests(self, runs: np.ndarray) -> np.ndarray:
        """A hash of the whole wording of each of these runs."""
        whole, extra = memoryview(self.data), self.min_bytes - 1
        places = zip(self.starts[runs].tolist(), self.counts[runs].tolist())
        return np.fromiter((xxhash.xxh64_intdigest(whole[s : s + n + extra]) for s, n in places), np.uint64, len(runs))

    def strings(self, keys: np.ndarray, crowded: np.ndarray) -> Iterator[tuple[int, int, int, bytes]]:
        """(key, document id, start, bytes) of the runs with these keys; those of crowded keys string by string."""
        runs, whole, extra = np.flatnonzero(among(self.keys, keys)), memoryview(self.data), self.min_bytes - 1
        for at in range(0, len(runs), RUNS_AT_ONCE):
            part = runs[at : at + RUNS_AT_ONCE]
            apart = among(self.keys[part], crowded)
            columns = (x.tolist() for x in (self.keys[part], self.owners[part], self.starts[part], self.counts[part], apart))
            for key, owner, start, count, split in zip(*columns):
                if split:
                    yield from ((key, owner, s, bytes(whole[s : s + extra + 1])) for s in range(start, start + count))
                else:
                    yield key, owner, start, bytes(whole[start : start + count + extra])


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(filter(None, table[column].to_pylist())), kind)


def _rows(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.table({name: pa.array(c, kinds[kind]) for (name, kind), c in zip(fields, columns)})


def _bucket(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)


def _packed_ids(table: pa.Table) -> pa.Table:
    """Step 0: the ids of one block whose whole text an earlier document has."""
    return _rows("block int, copies binary", [(table["block"][0].as_py(), table["id"].to_numpy().tobytes())])


def _more_wordings(block: Block, order: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """How many wordings besides the first each key has; its runs stand together in ``order``."""
    sizes = np.diff(begins, append=len(order))
    key = np.repeat(np.arange(len(begins)), sizes)
    repeated = np.repeat(sizes > 1, sizes)
    key, digests = key[repeated], block.digests(order[repeated])
    by_wording = np.lexsort((digests, key))
    key, digests = key[by_wording], digests[by_wording]
    return np.bincount(key[1:][(key[1:] == key[:-1]) & (digests[1:] != digests[:-1])], minlength=len(begins)).astype(np.int32)


def _name_keys(docs: pa.Table, told: pa.Table, min_bytes: int, n_buckets: int) -> pa.Table:
    """Step 1: the keys of one block, apart those that several of its documents have, and how many wordings they have."""
    if not len(docs):
        return _rows(KEYS_SCHEMA, [])
    block = Block(docs, told, min_bytes)
    order = np.argsort(block.keys, kind="stable")
    keys, owners = block.keys[order], block.owners[order]
    begins = np.flatnonzero(np.diff(keys, prepend=np.uint64(0)))
    if not len(begins):
        return _rows(KEYS_SCHEMA, [])
    several = np.minimum.reduceat(owners, begins) < np.maximum.reduceat(owners, begins)
    keys, more = keys[begins], _more_wordings(block, order, begins)
    cuts = np.searchsorted(_bucket(keys, n_buckets), np.arange(n_buckets + 1))
    parts = ((b, slice(lo, hi)) for b, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])) if lo < hi)
    number = docs["block"][0].as_py()
    rows = []
    for bucket, part in parts:
        varied = more[part] > 0
        columns = (keys[part][~several[part]], keys[part][several[part]], keys[part][varied], more[part][varied])
        rows.append((bucket, number, *(x.tobytes() for x in columns)))
    return _rows(KEYS_SCHEMA, rows)


def _shared_keys(table: pa.Table, crowded: int) -> pa.Table:
    """Step 2: tell each block which of its keys more than one document has."""
    single, several = (table[c].to_pylist() for c in ("single", "several"))
    in_several = _joined(table, "several", np.uint64)
    keys, wordings = np.unique(np.concatenate([_joined(table, "single", np.uint64), in_several]), return_counts=True)
    shared = np.union1d(keys[wordings > 1], in_several)
    np.add.at(wordings, np.searchsorted(keys, _joined(table, "varied", np.uint64)), _joined(table, "more", np.int32))
    hot, rows = keys[wordings > crowded], []
    for block, one, many in zip(table["block"].to_pylist(), single, several):
        own = np.frombuffer(one + many, np.uint64)
        own = own[among(own, shared)]
        if len(own):
            rows.append((block, own.tobytes(), own[among(own, hot)].tobytes()))
    return _rows(SHARED_SCHEMA, rows)


def _send_runs(docs: pa.Table, shared: pa.Table, min_bytes: int, n_buckets: int) -> pa.Table:
    """Step 2: each wording behind a shared key, with the least and greatest id in the block."""
    if not len(docs) or not len(shared):
        return _rows(RUNS_SCHEMA, [])
    block, number = Block(docs, shared, min_bytes), docs["block"][0].as_py()
    keys, crowded = (np.unique(_joined(shared, c, np.uint64)) for c in ("keys", "crowded"))
    parts = np.array_split(keys, 1 + len(block.keys) // (2 * RUNS_AT_ONCE))
    return _rows(RUNS_SCHEMA, [row for part in parts for row in _runs_to_send(block, number, part, crowded, n_buckets)])


def _runs_to_send(block: Block, number: int, keys: np.ndarray, crowded: np.ndarray, n_buckets: int) -> list[tuple]:
    """The rows of one block, by bucket, for some of its shared keys."""
    found, split = {}, set(crowded.tolist())
    for key, owner, _, string in block.strings(keys, crowded):
        seen = found.get((key, string))
        found[key, string] = (min(seen[0], owner), max(seen[1], owner)) if seen else (owner, owner)
    to = np.array([xxhash.xxh64_intdigest(s) if k in split else k for k, s in found], np.uint64)
    buckets, sent = _bucket(to, n_buckets), list(found.items())
    order = np.argsort(buckets, kind="stable")
    rows = []
    for part in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1) if len(order) else []:
        items = [sent[i] for i in part.tolist()]
        strings, owned = [s for (_, s), _ in items], np.array([o for _, o in items], np.int64)
        packed = (np.array([k for (k, _), _ in items], np.uint64), np.fromiter(map(len, strings), np.int32), owned[:, 0], owned[:, 1])
        key_bytes, lengths, least, greatest = (x.tobytes() for x in packed)
        rows.append((int(buckets[part[0]]), number, key_bytes, b"".join(strings), lengths, least, greatest))
    return rows


def _first_documents(table: pa.Table, min_bytes: int) -> pa.Table:
    """Step 3: the smallest id that holds each string, told to blocks with a greater one."""
    received = table.to_pylist()
    n_parts = 1 + sum(len(row["keys"]) // 8 for row in received) // RUNS_AT_ONCE
    return _rows(FIRST_SCHEMA, [row for part in range(n_parts) for row in _first_of_part(received, part, n_parts, min_bytes)])


def _first_of_part(received: list[dict], part: int, n_parts: int, min_bytes: int) -> list[tuple]:
    """What one bucket tells the blocks about the keys of one part; strings of different keys are never equal."""
    sent, wordings = [], {}
    for row in received:
        keys, lengths = np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["lengths"], np.int32)
        chosen = np.flatnonzero((keys >> np.uint64(1)) % np.uint64(n_parts) == part)
        ends = np.cumsum(lengths, dtype=np.int64)
        places = zip((ends - lengths)[chosen].tolist(), ends[chosen].tolist())
        keys, strings = keys[chosen].tolist(), [row["strings"][a:b] for a, b in places]
        least, greatest = (np.frombuffer(row[c], np.int64)[chosen].tolist() for c in ("least", "greatest"))
        sent.append((row["block"], keys, strings, greatest))
        for key, string, owner in zip(keys, strings, least):
            by_string = wordings.setdefault(key, {})
            by_string[string] = min(owner, by_string.get(string, LAST_ID))
    first, waiting, size = {}, [], 0
    for key, by_string in wordings.items():
        if len(by_string) == 1 or all(len(string) == min_bytes for string in by_string):
            first.update(by_string)
            continue
        waiting += by_string.items()
        size += sum(map(len, by_string))
        if size >= TRANSFORM_BYTES:
            first |= _resolved(waiting, min_bytes)
            waiting, size = [], 0
    first |= _resolved(waiting, min_bytes)
    rows = []
    for block, keys, strings, greatest in sent:
        told = [(k, s, first[s]) for k, s, g in zip(keys, strings, greatest) if _least(first[s]) < g]
        if told:
            holders = [[f] if isinstance(f, int) else f for _, _, f in told]
            packed = (
                np.array([k for k, _, _ in told], np.uint64),
                np.array([k for k, s, _ in told if len(s) == min_bytes], np.uint64),
                np.fromiter((xxhash.xxh64_intdigest(s) for _, s, _ in told), np.uint64),
                np.fromiter(map(len, holders), np.int32),
                np.fromiter(chain.from_iterable(holders), np.int64),
            )
            rows.append((block, *(x.tobytes() for x in packed)))
    return rows


def _least(holders: int | list[int]) -> int:
    return holders if isinstance(holders, int) else min(holders)


def _resolved(wordings: list[tuple[bytes, int]], min_bytes: int) -> dict[bytes, int | list[int]]:
    """By wording: the smallest id for each of its strings, or one number for all of them."""
    if not wordings:
        return {}
    strings, owners = zip(*wordings)
    holders = map(np.ndarray.tolist, least_by_substring(list(strings), np.array(owners, np.int64), min_bytes))
    return {string: h[0] if h.count(h[0]) == len(h) else h for string, h in zip(strings, holders)}


def _repeated_starts(block: Block, told: pa.Table) -> np.ndarray:
    """For every byte of the block, whether a string starts there that a document with a smaller id holds."""
    digests, counts = _joined(told, "digests", np.uint64), _joined(told, "counts", np.int32)
    first, begins = _joined(told, "first", np.int64), np.cumsum(counts, dtype=np.int64) - counts
    order = np.argsort(digests)
    digests, repeated = digests[order], np.zeros(len(block.data), bool)
    for column in ("keys", "split"):
        chosen = np.unique(_joined(told, column, np.uint64))
        strings = block.strings(chosen, chosen if column == "split" else chosen[:0])
        while some := [(xxhash.xxh64_intdigest(s), owner, start, len(s)) for _, owner, start, s in islice(strings, RUNS_AT_ONCE)]:
            digest, owners, starts, lengths = (np.array(x, kind) for x, kind in zip(zip(*some), (np.uint64, np.int64, np.int64, np.int64)))
            known = among(digest, digests)
            owners, starts, lengths = owners[known], starts[known], lengths[known] - block.min_bytes + 1
            entries = order[np.searchsorted(digests, digest[known])]
            nth = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            holders = first[np.repeat(begins[entries], lengths) + nth * np.repeat(counts[entries] > 1, lengths)]
            repeated[(np.repeat(starts, lengths) + nth)[holders < np.repeat(owners, lengths)]] = True
    return repeated


def _without_repeats(docs: pa.Table, told: pa.Table, min_bytes: int, as_text: bool) -> pa.Table:
    """Step 4: the texts of one block without the bytes that earlier documents hold."""
    if not len(docs):
        return pa.table({})
    block = Block(docs, told, min_bytes)
    repeated = _repeated_starts(block, told)
    whole, spans, kept = memoryview(block.data), [], []
    for document, (begin, end) in enumerate(zip(block.begins.tolist(), block.ends.tolist())):
        starts, removed = np.flatnonzero(repeated[begin:end]) + begin, []
        if len(starts):
            cuts = np.flatnonzero(np.diff(starts) > min_bytes)
            removed = list(zip(starts[np.append(0, cuts + 1)].tolist(), (starts[np.append(cuts, -1)] + min_bytes).tolist()))
        elif block.is_copy[document] and end - begin >= min_bytes:
            removed = [(begin, end)]
        edges = [begin, *(x for span in removed for x in span), end]
        rest = b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2]))
        kept.append(rest.decode("utf-8", "ignore") if as_text else rest)
        spans.append([{"start": a - begin, "length": b - a} for a, b in removed])
    span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
    return pa.table(
        {
            **{name: docs[name] for name in docs.column_names if name not in ("text", "block")},
            "n_bytes": pa.array(block.ends - block.begins, pa.int64()),
            "removed": pa.array(spans, span),
            "kept": pa.array(kept, pa.string() if as_text else pa.binary()),
        }
    )


def block_count(texts: DataFrame) -> int:
    """How many blocks keep the texts of one near ``BLOCK_BYTES``; at least one for each shuffle partition."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_bytes // BLOCK_BYTES))


def remove_repeats(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_bytes: int = 50,
    as_text: bool = False,
    crowded: int = CROWDED,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Each document without the bytes that a document with a smaller id already holds.

    A byte goes when a string of ``min_bytes`` bytes covers it that also starts in a
    document with a smaller id. Strings are judged on the texts as given, never across
    documents; repeats within one document stay. Null texts count as empty. Rows with the
    same id never remove each other's text, and rows without an id count as the last ones.
    Only the two named columns and those in ``keep`` are read. The number of blocks and buckets grows with the
    texts, so a task's memory doesn't; it handles its blocks one after the other.

    Returns (id_column, the columns in ``keep``, n_bytes, removed: array of start and length in bytes, kept). ``kept``
    is binary, or with ``as_text`` a string without characters that lost some of their bytes.
    """
    carried = [F.col(name).alias(f"_kept{i}") for i, name in enumerate(keep)]
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"), *carried)
    n = block_count(texts)
    texts = texts.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
    blocks = texts.groupBy("block")

    wordings = texts.where("id is not null").select("id", "block", F.sha2("text", 256).alias("digest"))
    least = wordings.groupBy("digest").agg(F.min("id").alias("first")).where("first is not null")
    later = wordings.join(least, "digest").where("id > first")
    copies = later.groupBy("block").applyInArrow(_packed_ids, "block int, copies binary")
    keys = blocks.cogroup(copies.groupBy("block")).applyInArrow(lambda a, b: _name_keys(a, b, min_bytes, n), KEYS_SCHEMA)
    shared = keys.groupBy("bucket").applyInArrow(lambda table: _shared_keys(table, crowded), SHARED_SCHEMA)
    shared = shared.unionByName(copies, allowMissingColumns=True)
    runs = blocks.cogroup(shared.groupBy("block")).applyInArrow(lambda a, b: _send_runs(a, b, min_bytes, n), RUNS_SCHEMA)
    first = runs.groupBy("bucket").applyInArrow(lambda table: _first_documents(table, min_bytes), FIRST_SCHEMA)
    first = first.unionByName(copies, allowMissingColumns=True)
    others = "".join(f"_kept{i} {docs.schema[name].dataType.simpleString()}, " for i, name in enumerate(keep))
    schema = f"id long, {others}n_bytes long, removed array<struct<start: long, length: long>>, kept {'string' if as_text else 'binary'}"
    kept = blocks.cogroup(first.groupBy("block")).applyInArrow(lambda a, b: _without_repeats(a, b, min_bytes, as_text), schema)
    return kept.withColumnsRenamed({"id": id_column} | {f"_kept{i}": name for i, name in enumerate(keep)})
