"""Packing of tokenized documents into as few training sequences as possible.

How pieces share sequences is planned on the histogram of their lengths, which is small
however many documents there are. A configuration is a set of lengths that fits into one
sequence. The linear program asks how often to use each configuration so that every piece
finds a place. It is not solved exactly but filled greedily at nearly fixed prices: long pieces,
which are hard to place late, cost more than their share of the room, and a length of which
much is left costs up to two percent more than one nearly used up. A knapsack dynamic
program over the capacity finds the dearest configurations at these prices, and each is used
as often as the pieces left allow. Their shares are rounded down to whole
sequences, with a tenth of each held back, so that the rest has pieces of every length
left to fill gaps with. That rest is packed best-fit, longest pieces first.

Spark then numbers the pieces of each length and looks up the place of each number.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.session import reliable_checkpoint

ROUNDS = 40
STEP = 1.0
PRICE_RANGE = 0.02
PRICE_POWER = 1.1
KEPT_SHARE = 0.9
KNOWN_WORDS = 250_000
TEXTS_PER_BATCH = 1_000
#: A full stop or comma that closes a word, after a letter that no normalization changes into anything else.
CLOSING_POINT = "([A-Za-zÀ-ÖØ-öø-ÿ])([.,])([ \n]|$)"
#: Small letters that most normalizers leave as they are.
SMALL_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
OF_SMALL_LETTERS = re.compile(f"[{SMALL_LETTERS}]+")


def _fill_table(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """For every room up to the capacity, the length to place first in its dearest filling."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        n = fitting[room]
        best[room], choice[room] = best[room - 1], -1
        if n:
            values = best[room - lengths[:n]] + prices[:n]
            top = int(values.argmax())
            if values[top] > best[room]:
                best[room], choice[room] = values[top], top
    return choice


def configuration_shares(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> dict[tuple[int, ...], float]:
    """How often to use each configuration (indexes of lengths) to place nearly all pieces."""
    left, shares = counts.astype(float), Counter()
    for _ in range(ROUNDS):
        prices = (lengths / capacity) ** PRICE_POWER * np.exp(PRICE_RANGE * (left / counts - 1))
        prices[left < 1] = 0
        choice = _fill_table(lengths, prices, capacity).tolist()
        for seed in np.flatnonzero(left >= 1)[::-1].tolist():
            chosen, room = [seed], capacity - int(lengths[seed])
            while room > 0:
                if choice[room] < 0:
                    room -= 1
                    continue
                chosen.append(choice[room])
                room -= int(lengths[choice[room]])
            configuration = tuple(sorted(chosen, reverse=True))
            uses = Counter(configuration)
            share = min(min(left[i] / n for i, n in uses.items()), max(STEP * counts[seed], 1.0))
            if share > 0:
                shares[configuration] += share
                for i, n in uses.items():
                    left[i] -= n * share
    return shares


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """(pieces of each length in a sequence, number of such sequences) for all pieces."""
    lengths = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[n] for n in lengths.tolist()], np.int64)
    left, plan = counts.copy(), []
    for configuration, share in configuration_shares(lengths, counts, capacity).items():
        uses = Counter(configuration)
        times = min(int(KEPT_SHARE * share), *(int(left[i]) // n for i, n in uses.items()))
        if times:
            plan.append(({int(lengths[i]): n for i, n in uses.items()}, times))
            for i, n in uses.items():
                left[i] -= n * times
    return _best_fit({int(n): int(c) for n, c in zip(lengths, left) if c}, plan, capacity)


def _best_fit(left: dict[int, int], plan: list[tuple[dict[int, int], int]], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Place the rest, longest first, where the least room remains; equal sequences move as one."""
    by_room: dict[int, list[tuple[dict[int, int], int]]] = {}
    for uses, times in plan:
        by_room.setdefault(capacity - sum(k * n for k, n in uses.items()), []).append((uses, times))
    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            room = min((r for r in by_room if r >= length), default=None)
            if room is None:
                each = capacity // length
                uses, times = {}, -(-count // each)
                room = capacity
            else:
                uses, times = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room]
            each = min(room // length, count)
            filled = min(times, count // each)
            if times > filled and uses:
                by_room.setdefault(room, []).append((uses, times - filled))
            by_room.setdefault(room - each * length, []).append((uses | {length: uses.get(length, 0) + each}, filled))
            count -= each * filled
    return [group for groups in by_room.values() for group in groups]


class WordEncoder:
    """Token ids of texts, put together from the remembered ids of their words.

    Words are what plain spaces and line breaks separate, which gives the ids of the whole
    text for tokenizers that drop white space. A full stop or comma after a letter is a word
    of its own. The different words of many texts are looked up once, and array operations
    put their ids in the order of the texts. New words are encoded many at a time. Where
    tokens tell the end of a word, words of letters alone are told apart by that; others get
    a mark between them that no word can contain.
    """

    mark = " <between words> "

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.for_small_letters = self._without_normalizer()
        self.tokenizer.add_special_tokens([self.mark])
        self.mark_id = self.tokenizer.token_to_id(self.mark)
        self.ignores_case = self.tokenizer.encode("A", add_special_tokens=False).ids == self.tokenizer.encode("a", add_special_tokens=False).ids
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}
        self.met_again: set[str] = set()

    def _without_normalizer(self):
        """A faster tokenizer for words of small letters, if normalization leaves every two of these alone."""
        whole, added = self.tokenizer, self.tokenizer.get_added_tokens_decoder().values()
        pairs = " ".join(a + b for a in SMALL_LETTERS for b in SMALL_LETTERS)
        if whole.normalizer and whole.normalizer.normalize_str(pairs) != pairs or any(token.content.isalpha() for token in added):
            return whole
        faster = type(whole)(whole.model)
        if whole.pre_tokenizer:
            faster.pre_tokenizer = whole.pre_tokenizer
        return faster

    def _ids(self, words: list[str], between: str, tokenizer=None) -> list[np.ndarray]:
        groups = [between.join(words[i : i + 500]) for i in range(0, len(words), 500)]
        few_at_once = (groups[i : i + 10] for i in range(0, len(groups), 10))
        return [np.array(e.ids, "<u4") for few in few_at_once for e in (tokenizer or self.tokenizer).encode_batch_fast(few, add_special_tokens=False)]

    def _encode_words(self, words: list[str], tokenizer=None) -> None:
        """Remember the ids of words of letters, which must each end with a token of its own kind."""
        if not words:
            return
        ids = np.concatenate(self._ids(words, " ", tokenizer))
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
        if len(ends) != len(words):
            return self._encode_marked(words)
        packed, ends = ids.tobytes(), ends.tolist()
        self.known.update(zip(words, (packed[a:b] for a, b in zip([0, *ends], ends))))

    def _encode_marked(self, words: list[str]) -> None:
        for at, ids in enumerate(self._ids(words, self.mark)):
            ends = np.append(np.flatnonzero(ids == self.mark_id), len(ids)) * 4
            packed = ids.tobytes()
            spans = zip([0, *(ends[:-1] + 4).tolist()], ends.tolist())
            self.known.update(zip(words[500 * at : 500 * (at + 1)], (packed[a:b] for a, b in spans)))

    def _learn(self, words: set[str]) -> None:
        """Remember new words."""
        small = [*filter(OF_SMALL_LETTERS.fullmatch, words)]
        others = words.difference(small)
        of_letters = [word for word in others if word.isalpha() and word.lower().isalpha()]
        self._encode_words(small, self.for_small_letters)
        self._encode_words(of_letters)
        self._encode_marked([*others.difference(of_letters)])

    def _forget(self, coming: int) -> None:
        """Make room for new words: most words never recur, so those met only once go first."""
        if len(self.known) + coming > KNOWN_WORDS:
            kept = self.met_again if len(self.met_again) < KNOWN_WORDS // 2 else ()
            self.known = {word: self.known[word] for word in kept}
            self.met_again = set()

    def forget_rare(self) -> None:
        """Leave only words that recur behind in a process that waits for its next task."""
        self._forget(KNOWN_WORDS)

    def _split(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The different words of the texts, the number of each word in turn, and where the words of each text begin."""
        column = pc.fill_null(pa.array(texts, pa.large_string()), "")
        column = pc.replace_substring(pc.replace_substring_regex(column, CLOSING_POINT, r"\1 \2\3"), "\n", " ")
        split = pc.split_pattern(column, " ")
        as_written = split.flatten().dictionary_encode()
        words = as_written.dictionary
        if self.ignores_case:
            words = pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words)
        different = words.dictionary_encode()
        return different.dictionary.to_numpy(zero_copy_only=False).tolist(), different.indices.to_numpy()[as_written.indices.to_numpy()], split.offsets.to_numpy()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers; none for a null text."""
        words, numbers, begins = self._split(texts)
        self._forget(len(words))
        new = set(words) - self.known.keys()
        self.met_again.update(word for word in words if word not in new)
        self._learn(new)
        packed = [*map(self.known.__getitem__, words)]
        ids, lengths = np.frombuffer(b"".join(packed), "<u4"), np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        shifts = np.cumsum(lengths) - lengths
        for begin, end in zip(begins[:-1].tolist(), begins[1:].tolist()):
            row = numbers[begin:end]
            counts = lengths[row]
            before = np.cumsum(counts) - counts
            yield ids[np.repeat(shifts[row] - before, counts) + np.arange(counts.sum())].tobytes()


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process, which later tasks use again."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Token ids of every text and a closing ``end_id``, cut into pieces of at most ``capacity``.

    The tokenizer must drop white space and read the words around it independently. Null
    texts count as empty and give one piece, the closing id. Only the two named columns are
    read; repeated rows give repeated pieces.

    Returns (id_column, piece from 0, start within the document, length, ids: little-endian
    unsigned 32-bit numbers).
    """
    names = [id_column, "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, size = word_encoder(tokenizer_path), np.uint32(end_id).tobytes(), 4 * capacity
        for batch in batches:
            pa.default_memory_pool().release_unused()
            for at in range(0, len(batch), TEXTS_PER_BATCH):
                part, rows = batch.slice(at, TEXTS_PER_BATCH), []
                for row, ids in enumerate(encoder.encode(part.column(1).to_pylist())):
                    ids += end
                    rows += ((row, p, p * capacity, ids[s : s + size]) for p, s in enumerate(range(0, len(ids), size)))
                document, piece, start, ids = zip(*rows)
                columns = [part.column(0).take(pa.array(document)), pa.array(piece, pa.int32()), pa.array(start, pa.int64())]
                lengths = pa.array([len(x) // 4 for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([*columns, lengths, pa.array(ids, pa.binary())], names)
        encoder.forget_rare()
        pa.default_memory_pool().release_unused()

    chosen = docs.select(F.col(id_column).cast("long").alias(id_column), F.col(text_column).cast("string"))
    return chosen.mapInArrow(cut, f"`{id_column}` long, piece int, start long, length long, ids binary")


@contextmanager
def small_batches(spark: SparkSession, rows: int = TEXTS_PER_BATCH) -> Iterator[None]:
    """Jobs that run inside hand Python at most ``rows`` rows at a time, to hold fewer texts in memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def pack(pieces: DataFrame, capacity: int = 2048, length_column: str = "length") -> DataFrame:
    """``pieces`` with the sequence each one joins and its offset there, gapless from 0.

    Lengths lie between 1 and ``capacity``; a null length fails. All columns are kept, so
    drop what later steps do not need. Which of several pieces of one length goes where is
    arbitrary. An empty table gives no row.

    Adds (sequence_id, offset), both long.
    """
    spread = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.monotonically_increasing_id() % spread
    with small_batches(pieces.sparkSession):
        stored = reliable_checkpoint(pieces.withColumn("_size", F.col(length_column).cast("int")).withColumn("_part", salt))
    parts = stored.groupBy("_size", "_part").agg(F.count("*").alias("_count"))
    histogram = {r["_size"]: r["n"] for r in parts.groupBy("_size").agg(F.sum("_count").alias("n")).collect()}
    if any(size is None or not 0 < size <= capacity for size in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")

    slots, next_sequence, next_rank = [], 0, Counter()
    for uses, times in plan_sequences(histogram, capacity) if histogram else []:
        offset = 0
        for size, each in sorted(uses.items(), reverse=True):
            slots.append((size, next_rank[size], next_rank[size] + each * times, each, next_sequence, offset))
            next_rank[size] += each * times
            offset += each * size
        next_sequence += times
    places = pieces.sparkSession.createDataFrame(slots, "_size int, _from long, _to long, _each long, _sequence long, _offset long")

    before = Window.partitionBy("_size").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = parts.select("_size", "_part", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_ahead"))
    within = F.row_number().over(Window.partitionBy("_size", "_part").orderBy("_size")) - 1
    ranked = stored.withColumn("_rank", within).join(ahead, ["_size", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_ahead"))
    nth = F.col("_rank") - F.col("_from")
    placed = ranked.join(F.broadcast(places), "_size").where("_rank >= _from and _rank < _to")
    return placed.select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(nth / F.col("_each"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("_size")).cast("long").alias("offset"),
    )
