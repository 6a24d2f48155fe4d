"""Ranked lexical search of many queries in one pass over a length-stratified index.

A document's score depends on how often it holds the query's terms and on its length, which
only enters through a whole number, the normaliser. The index groups documents of equal
normaliser into strata, with the postings of a stratum by term frequency. Within a stratum,
the impact of a posting depends on its frequency alone and is computed once for each. The
largest frequency of every term bounds what a query can score in the stratum; strata are
visited from the highest bounds down, and queries that can't gain from a stratum skip it.

The index holds the terms that the queries use, and counts all others as length.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise.session import checkpoint_dir

LENGTH_SHARE = 75
SLICE_TERMS = 500_000
WINDOW_POSTINGS = 2_000_000
TABLE_CELLS = 4_000_000

#: Bytes of UTF-8 that belong to terms (digits, letters, all beyond ASCII) and their lower case; others part terms.
TERM_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def index_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Each document's length in terms, and its postings of ``terms`` by their places in that list.

    ``docs`` has columns id and text. Returns (id, length, terms, counts), the last two as
    little-endian 32-bit numbers.
    """
    known = docs.sparkSession.sparkContext.broadcast({term: place for place, term in enumerate(terms)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place_of = known.value.get
        for batch in batches:
            lengths, places, counts = [], [], []
            for text in batch.column(1).to_pylist():
                found = terms_of(text)
                lengths.append(len(found))
                here = np.fromiter(map(place_of, found, repeat(-1)), np.int32, len(found))
                place, times = np.unique(here[here >= 0], return_counts=True)
                places.append(place.astype("<i4").tobytes())
                counts.append(times.astype("<i4").tobytes())
            columns = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(places, pa.binary()), pa.array(counts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "length", "terms", "counts"])

    return docs.mapInArrow(count, "id long, length long, terms binary, counts binary")


def document_counts(index: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(total[held])], ["term", "n"])

    found = index.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(n_terms, np.int64)
    counts[found["term"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


class Queries:
    """Terms of the queries with their weights, and the best documents of each query so far."""

    def __init__(self, terms: np.ndarray, queries: np.ndarray, weights: np.ndarray, n_queries: int, top: int):
        order = np.argsort(terms, kind="stable")
        self.terms, self.queries, self.weights = terms[order], queries[order], weights[order]
        self.n_queries, self.top = n_queries, top
        self.best = np.zeros((0, 3), np.int64)
        self.least = np.ones(n_queries, np.int64)

    def visit(self, active: np.ndarray, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Score the stratum's documents for the active queries and keep the best."""
        live = active[self.queries]
        its_terms, queries, weights = self.terms[live], (np.cumsum(active) - 1)[self.queries[live]], self.weights[live]
        first, last = np.searchsorted(its_terms, terms), np.searchsorted(its_terms, terms, "right")
        uses = last - first
        places = np.arange(uses.sum()) + np.repeat(first - np.append(0, np.cumsum(uses)[:-1]), uses)
        cells = queries[places] * len(ids) + np.repeat(docs, uses)
        numbers = np.flatnonzero(active)
        # Sums of whole numbers below 2**53 are exact in doubles.
        scores = np.bincount(cells, weights[places] * np.repeat(impacts, uses), len(numbers) * len(ids)).astype(np.int64)
        scores = scores.reshape(len(numbers), len(ids))
        query, doc = np.nonzero(scores >= self.least[numbers][:, None])
        if not len(query):
            return
        found = np.stack([numbers[query], scores[query, doc], ids[doc]], axis=1)
        rows = np.concatenate([self.best, found])
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        starts = np.searchsorted(rows[:, 0], np.arange(self.n_queries))
        rank = np.arange(len(rows)) - starts[rows[:, 0]]
        self.best = rows[rank < self.top]
        full = rows[rank == self.top - 1]
        self.least[full[:, 0]] = full[:, 1]

    def bounds(self, most: np.ndarray) -> np.ndarray:
        """The highest score each query can reach where no impact of a term exceeds ``most``."""
        return np.bincount(self.queries, self.weights * most[self.terms], self.n_queries)


def _visit_strata(queries: Queries, n_terms: int, rows: list[tuple[int, int, bytes, bytes]]) -> None:
    """Visit the strata of the documents (normaliser, id, terms, counts), highest bounds first."""
    normaliser = np.array([row[0] for row in rows], np.int64)
    ids = np.array([row[1] for row in rows], np.int64)
    sizes = [len(row[2]) // 4 for row in rows]
    docs = np.repeat(np.arange(len(rows)), sizes)
    terms = np.frombuffer(b"".join(row[2] for row in rows), "<i4")
    counts = np.frombuffer(b"".join(row[3] for row in rows), "<i4").astype(np.int64)
    order = np.lexsort((counts, normaliser[docs]))
    docs, terms, counts = docs[order], terms[order], counts[order]
    levels, starts = np.unique(normaliser[docs], return_index=True)

    strata = []
    for level, start, end in zip(levels.tolist(), starts.tolist(), [*starts[1:].tolist(), len(docs)]):
        frequencies, which = np.unique(counts[start:end], return_inverse=True)
        impacts = (1_000_000_000 * frequencies // (1000 * frequencies + 8 * level))[which]
        most = np.zeros(n_terms, np.int64)
        most[terms[start:end]] = impacts  # in ascending order, so the largest stays
        bound = queries.bounds(most)
        strata.append((float(bound.sum()), start, end, bound, impacts))
    for _, start, end, bound, impacts in sorted(strata, key=lambda s: -s[0]):
        active = bound >= queries.least
        if active.any():
            here, numbers = np.unique(docs[start:end], return_inverse=True)
            step = max(1, TABLE_CELLS // queries.n_queries)
            for at in range(0, len(here), step):
                part = (numbers >= at) & (numbers < at + step)
                queries.visit(active, ids[here[at : at + step]], numbers[part] - at, terms[start:end][part], impacts[part])


def _deal_strata(index: DataFrame, n_documents: int, n_terms: int) -> DataFrame:
    """The index with every document's normaliser, equal ones together; crowded strata are spread."""
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    normaliser = F.expr(f"{100 - LENGTH_SHARE} + ({LENGTH_SHARE} * length * {n_documents}L) div {n_terms}L").alias("normaliser")
    index = index.where("octet_length(terms) > 0").select(normaliser, "id", "terms", "counts")
    # At most as many strata as tasks can hold more than one task's share.
    share = max(1, n_documents // tasks)
    crowded = index.groupBy("normaliser").count().where(F.col("count") > share)
    parts = F.broadcast(crowded.select("normaliser", F.ceil(F.col("count") / share).alias("parts")))
    part = F.pmod(F.xxhash64("id", "terms"), F.coalesce("parts", F.lit(1)))
    return index.join(parts, "normaliser", "left").withColumn("part", part).repartition(tasks, "normaliser", "part").drop("parts", "part")


def _search(index: DataFrame, items: list[tuple[int, Counter]], terms: list[bytes], top: int) -> DataFrame:
    """(item, doc_id, score) of the best documents of each task."""
    size = index.agg(F.count_if(F.col("length") > 0).alias("documents"), F.sum("length").alias("terms")).first()
    held = document_counts(index, len(terms)).tolist()
    weight = [math.floor(1000 * math.log((2 * size["documents"] + 2) / (2 * n + 1))) for n in held]
    place_of = {term: place for place, term in enumerate(terms)}
    uses = np.array([(place_of[t], q, n * weight[place_of[t]]) for q, (_, wanted) in enumerate(items) for t, n in wanted.items()], np.int64)
    shared = index.sparkSession.sparkContext.broadcast(uses.reshape(-1, 3))
    n_terms, n_queries = len(terms), len(items)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, rows, held = Queries(*shared.value.T, n_queries, top), [], 0
        for batch in batches:
            rows += zip(*(column.to_pylist() for column in batch.columns))
            held += batch.column(2).nbytes // 4
            if held >= WINDOW_POSTINGS:
                _visit_strata(queries, n_terms, rows)
                rows, held = [], 0
        if rows:
            _visit_strata(queries, n_terms, rows)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in queries.best[:, [0, 2, 1]].T], ["query", "id", "score"])

    return _deal_strata(index, size["documents"], max(size["terms"] or 0, 1)).mapInArrow(best, "query long, id long, score long")


def ranked_search(
    docs: DataFrame, items: DataFrame, top: int = 10, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id"
) -> DataFrame:
    """The ``top`` highest-scoring documents of each item, best first.

    Terms are runs of digits, letters and characters beyond ASCII; only A-Z are lower-cased.
    Rare terms weigh more, repeated ones add less and less, and long documents count less.
    Equal scores are ordered by ascending document id. Documents that share no term with an
    item are not returned for it. Null texts have no term. Rows without a document id count
    in all statistics but can't be returned; repeated rows are documents, and items, of their
    own. Without documents or items there is no row. Only the named columns are read; the
    items' text has the documents' column name. Items are read in slices with at most about
    ``SLICE_TERMS`` different terms, each of which needs its own pass over the documents.

    Returns (item_column, rank from 1, id_column, score).
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/search-{uuid.uuid4().hex}"
    read = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    found = spark.createDataFrame([], f"`{item_column}` long, rank int, `{id_column}` long, score long")

    def search(number: int, items: list[tuple[int, Counter]], terms: set[bytes]) -> DataFrame:
        ordered = sorted(terms)
        path = f"{folder}/{number}"
        index_terms(read, ordered).write.parquet(path)
        best = _search(spark.read.parquet(path), items, ordered, top)
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
        names = F.broadcast(spark.createDataFrame([(q, item) for q, (item, _) in enumerate(items)], "query long, item long"))
        ranked = best.withColumn("rank", rank).where(F.col("rank") <= top).join(names, "query")
        return ranked.select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")

    wanted, terms, number = [], set(), 0
    rows = items.select(F.col(item_column).cast("long"), F.col(text_column).cast("binary")).toLocalIterator()
    for item, text in rows:
        held = Counter(terms_of(text))
        wanted.append((item, held))
        terms |= held.keys()
        if len(terms) >= SLICE_TERMS:
            found = found.unionByName(search(number, wanted, terms))
            wanted, terms, number = [], set(), number + 1
    return found.unionByName(search(number, wanted, terms)) if terms else found
