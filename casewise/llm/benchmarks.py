"""Finds benchmark items that documents contain, so that they can be kept out of training.

A document is compared with an item through windows of as many words as the item has.
Windows worth a look hold enough weight in five-word shingles that the benchmark has too.
Each gets a SimHash fingerprint of its weighted shingles. An index over the eight bytes of
the items' fingerprints returns every item within ``MAX_BITS`` bits: at that distance some
byte differs in at most ``MAX_BITS // 8`` bits, and the index lists each item under all such
byte values. The weighted similarity of the shingles themselves then decides.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.llm.rolling import among, mixed, over_windows

MAX_BITS = 20
SLICE_BYTES = 4_000_000
TO_WORDS = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))
NEAR_BYTES = [sum(1 << b for b in flipped) for n in range(MAX_BITS // 8 + 1) for flipped in combinations(range(8), n)]


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words between ASCII punctuation and white space."""
    return (text or "").encode("utf-8", "replace").translate(TO_WORDS).split()


def shingles_of(words: list[bytes], size: int) -> list[tuple[bytes, ...]]:
    return list(zip(*(words[i:] for i in range(min(size, len(words))))))


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A hash of each shingle, valid within this process."""
    return over_windows(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64) * np.uint64(3), min(size, len(words)), mixed)


def fingerprints(hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the ``length`` shingles from each start, as eight bytes a row."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float64) * 2 - 1
    sums = np.vstack([np.zeros(64), np.cumsum(bits * weights[:, None], axis=0)])
    return np.packbits(sums[starts + length] - sums[starts] > 1e-9, axis=1)


class Benchmark:
    """Fingerprints and weighted shingles of benchmark items, grouped by their word count.

    ``repeated`` counts the shingles that several of all ``n_items`` items have, which also
    may be items of other slices.
    """

    def __init__(self, items: list[tuple[int, str]], size: int, repeated: dict[tuple[bytes, ...], int], n_items: int):
        self.size, self.rare = size, 1 + math.log(max(n_items, 1))
        self.weight = {shingle: self.rare - math.log(n) for shingle, n in repeated.items()}
        self.items, weight_of, own = [], {int(shingle_hashes([*s], size)[0]): w for s, w in self.weight.items()}, set()
        self.index: dict[int, dict[tuple[int, int], list[int]]] = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            shingles, hashes = shingles_of(words, size), shingle_hashes(words, size)
            weights = np.array([self.weight.get(s, self.rare) for s in shingles])
            weight_of.update(zip(hashes.tolist(), weights.tolist()))
            own.update(hashes.tolist())
            print_ = fingerprints(hashes, weights, np.zeros(1, np.int64), len(hashes))[0]
            for place, byte in enumerate(print_.tolist()):
                for flipped in NEAR_BYTES:
                    self.index[len(words)][place, byte ^ flipped].append(len(self.items))
            self.items.append((item_id, Counter(shingles), print_))
        self.hashes = np.array(sorted(weight_of), np.uint64)
        self.weights = np.array([weight_of[h] for h in self.hashes.tolist()])
        self.own = np.array([h in own for h in self.hashes.tolist()], float)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True

    def similarity(self, left: Counter, right: Counter) -> float:
        shared, both = left & right, left | right
        total = sum(n * self.weight.get(s, self.rare) for s, n in both.items())
        return sum(n * self.weight.get(s, self.rare) for s, n in shared.items()) / total

    def matches(self, text: str | None, least: float) -> dict[int, tuple[float, int, int]]:
        """By item id: (similarity, first word, words) of its closest window in the text."""
        words, found = words_of(text), {}
        for n_words in self.index if words else ():
            if n_words < self.size:
                self._compare(words, n_words, n_words, least, found)
        if len(words) >= self.size:
            self._compare(words, self.size, None, least, found)
        return found

    def _compare(self, words: list[bytes], size: int, only: int | None, least: float, found: dict) -> None:
        if len(words) < size:
            return
        hashes = shingle_hashes(words, size)
        hits = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        hits = hits[among(hashes[hits], self.hashes)]
        if not len(hits):
            return
        weights, shared = np.full(len(hashes), self.rare), np.zeros(len(hashes))
        known = np.searchsorted(self.hashes, hashes[hits])
        weights[hits] = self.weights[known]
        shared[hits] = self.weights[known] * self.own[known]
        total, held = (np.concatenate([[0.0], np.cumsum(x)]) for x in (weights, shared))
        for n_words in [only] if only else [n for n in self.index if n >= self.size]:
            length = min(n_words - size + 1, len(hashes))
            enough = held[length:] - held[:-length] >= least * (total[length:] - total[:-length]) - 1e-9
            starts = np.flatnonzero(enough)
            if not len(starts):
                continue
            low, high = int(starts[0]), int(starts[-1]) + length
            prints = fingerprints(hashes[low:high], weights[low:high], starts - low, length)
            for start, print_ in zip(starts.tolist(), prints):
                near = {i for place, byte in enumerate(print_.tolist()) for i in self.index[n_words].get((place, byte), ())}
                near = [i for i in near if int(np.bitwise_count(self.items[i][2] ^ print_).sum()) <= MAX_BITS]
                window = Counter(shingles_of(words[start : start + n_words], size)) if near else None
                for i in near:
                    item_id, shingles, _ = self.items[i]
                    score = self.similarity(window, shingles)
                    if score >= least and (score, -start) > (found.get(item_id, (0, 0))[0], -found.get(item_id, (0, 0))[1]):
                        found[item_id] = (score, start, n_words)


def repeated_shingles(items: DataFrame, size: int) -> dict[tuple[bytes, ...], int]:
    """Shingles that more than one item has, with the number of these items."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"shingle": [b" ".join(s) for text in batch["text"] for s in set(shingles_of(words_of(text), size))]})

    counted = items.select("text").mapInPandas(split, "shingle binary").groupBy("shingle").count().where("count > 1")
    return {tuple(bytes(r["shingle"]).split(b" ")): r["count"] for r in counted.collect()}


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    shingle_words: int = 5,
    least_similarity: float = 0.8,
) -> DataFrame:
    """Pairs of a document and a benchmark item that one of its passages repeats.

    A passage repeats an item when their shingles have a weighted similarity of at least
    ``least_similarity``: shared weight over the weight of both, where shingles that few
    items have weigh more. Items shorter than a shingle count as a single one. Case and
    ASCII punctuation do not matter. Null and wordless texts on either side match nothing;
    repeated documents each give their pairs. The benchmark travels to the tasks in slices
    of at most about ``SLICE_BYTES`` bytes, each compared with all documents in turn; weights
    come from the whole benchmark, so the slices do not change the result.

    Returns (id_column, item_id, similarity, first_word, n_words).
    """
    items = benchmark.select(F.col(item_id_column).cast("long").alias("id"), F.col(item_text_column).cast("string").alias("text")).distinct()
    size, n_items = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    n_slices = 1 + size // SLICE_BYTES
    repeated = repeated_shingles(items, shingle_words)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"`{id_column}` long, item_id long, similarity double, first_word long, n_words long"

    def compared(part: int) -> DataFrame:
        rows = [(r["id"], r["text"]) for r in items.where(F.pmod(F.xxhash64("id"), F.lit(n_slices)) == part).collect()]

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = Benchmark(rows, shingle_words, repeated, n_items)
            for batch in batches:
                found = [
                    (doc_id, item_id, *match)
                    for doc_id, text in zip(batch["id"], batch["text"])
                    for item_id, match in index.matches(text, least_similarity).items()
                ]
                yield pd.DataFrame(found, columns=[id_column, "item_id", "similarity", "first_word", "n_words"])

        return texts.mapInPandas(find, schema)

    return reduce(DataFrame.unionByName, map(compared, range(n_slices)))
