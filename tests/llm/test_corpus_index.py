"""Exact duplicates, the prefix trie and ranked search against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from casewise.llm import exact, prefixes, queries, search


def equal_groups(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), doc_id))
    for key, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            yield doc_id, (keep, len(members), doc_id == keep, hashlib.sha256(key.encode()).hexdigest())


@pytest.mark.parametrize("table_bytes", [exact.TABLE_BYTES, 40, 1])
def test_one_of_equal_texts_stays(spark, table_bytes):
    random.seed(4)
    texts = [None, "", " \t\r\n\x0b\x0c", "a b", "ab ", " ab", "é\x00", "x" * 3000, "x " * 3000]
    texts += [" ".join(random.choices("abc", k=random.randint(1, 4))) for _ in range(150)] + ["same text"] * 120
    rows = list(enumerate(texts))
    random.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'n' AS node", "1 AS size").repartition(7)
    found = exact.exact_duplicates(docs, table_bytes=table_bytes).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == dict(equal_groups(rows))
    assert len(found) == len(rows)


def test_repeated_rows_and_rows_without_an_id_keep_one(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    found = sorted((r.keep_id or 0, r.group_size, r.kept) for r in exact.exact_duplicates(docs).collect())
    assert found == [(0, 1, True), (1, 3, False), (1, 3, False), (1, 3, True)]
    assert exact.exact_duplicates(docs.where("false")).count() == 0


def trie_of(conversations):
    members, ends, chars = {}, {}, {(): 0}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
        ends.setdefault(tuple(turns), []).append(conv_id)
        chars |= {tuple(turns[: d + 1]): len(t[1]) for d, t in enumerate(turns)}
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)]
        yield (
            min(convs),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(convs),
            sum(len(m) == len(node) + 1 for m in below),
            len(leaves),
            sum((len(members[n]) - 1) * chars[n] for n in below),
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        )


@pytest.mark.parametrize("container_sequences", [prefixes.CONTAINER_SEQUENCES, 3, 1])
def test_trie_nodes(spark, container_sequences, monkeypatch):
    monkeypatch.setattr(prefixes, "CONTAINER_SEQUENCES", container_sequences)
    monkeypatch.setattr(prefixes.prefix_trie, "__defaults__", (container_sequences,))
    random.seed(8)
    said = [("user", "a"), ("assistant", "bb"), ("user", ""), ("", "ccc")]
    conversations = {n: random.choices(said, k=random.choice([0, 1, 2, 3, 6])) for n in range(5, 160)}
    conversations |= {n: [said[0]] * 9 for n in range(200, 230)}
    rows = [(c, t or None, role or None, text or None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS path", "2 AS head")
    names = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = Counter(tuple(r) for r in queries.conversation_prefixes(turns, names).collect())
    assert found == Counter(trie_of(conversations))


def test_trie_of_nothing_and_of_turnless_conversations(spark):
    turns = spark.createDataFrame([(None, 1, "user", "a")], "conv_id long, turn long, role string, text string")
    empty = turns.where("false")
    assert queries.conversation_prefixes(empty, empty.select("conv_id")).count() == 0
    only = queries.conversation_prefixes(empty, turns.selectExpr("7L AS conv_id")).collect()
    assert [tuple(r)[:7] for r in only] == [(7, 0, None, 1, 0, 1, 0)]
    assert queries.conversation_prefixes(turns, empty.select("conv_id")).count() == 2


TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def ranked(documents, items, top):
    lower = {c: c + 32 for c in range(65, 91)}
    terms = lambda text: TERM.findall((text or "").translate(lower))
    held = {doc_id: Counter(terms(text)) for doc_id, text in documents}
    n, total = sum(map(bool, held.values())), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    for item, text in items:
        scores = []
        for doc_id, counts in held.items():
            m = 25 + 75 * counts.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text))
            scores += [(-score, doc_id)] if score > 0 else []
        yield from ((item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1))


@pytest.mark.parametrize("window, cells, slice_terms", [(search.WINDOW_POSTINGS, search.TABLE_CELLS, search.SLICE_TERMS), (50, 1, 30)])
def test_best_documents_of_each_item(spark, monkeypatch, window, cells, slice_terms):
    random.seed(6)
    words = [*(f"w{n}" for n in range(40)), "É", "é", "AB", "ab", "\u0085x", "7"]
    pick = lambda n: random.choice([" ", ", ", "_", "\n"]).join(random.choices(words, weights=range(len(words), 0, -1), k=n))
    documents = list(enumerate([None, "", " .,; ", *(pick(random.choice([1, 3, 3, 3, 8, 60])) for _ in range(400)), *["w1 w2"] * 50]))
    items = list(enumerate([None, "", "nowhere", *(pick(random.randint(1, 15)) for _ in range(30))]))
    monkeypatch.setattr(search, "WINDOW_POSTINGS", window)
    monkeypatch.setattr(search, "TABLE_CELLS", cells)
    monkeypatch.setattr(search, "SLICE_TERMS", slice_terms)
    docs = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS score").repartition(5)
    wanted = spark.createDataFrame(items, "item_id long, text string")
    found = sorted(tuple(r) for r in search.ranked_search(docs, wanted, top=10).collect())
    assert found == sorted(ranked(documents, items, 10))
    assert search.ranked_search(docs.where("false"), wanted).count() == 0
    assert search.ranked_search(docs, wanted.where("false")).count() == 0
