"""Near-duplicates and repeated passages against brute force, on texts made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from casewise.llm import repeats, simhash
from casewise.llm.components import connected_components

ODD_TEXTS = [None, "", " \n\t ", "one", "one", "é\x00é", "x" * 900, "x" * 700, "y" * 49]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'a' AS id", "1 AS block", "2 AS node")


def test_components_of_chains_and_stars(spark):
    edges = [(n, n + 1) for n in range(10, 40)] + [(100, n) for n in range(101, 120)] + [(5, 5), (None, 7), (11, 10)]
    found = dict(connected_components(spark.createDataFrame(edges, "node long, other long")).collect())
    assert {n: c for n, c in found.items() if n < 100} == {n: 10 for n in range(11, 41)}
    assert {n for n, c in found.items() if c == 100} == set(range(101, 120))


def test_groups_link_all_close_fingerprints(spark):
    random.seed(3)
    words = [f"w{n}" for n in range(300)]
    base = [random.choices(words, k=250) for _ in range(12)]
    texts = list(ODD_TEXTS)
    for _ in range(150):
        text = list(random.choice(base))
        for _ in range(random.randint(0, 3)):
            text[random.randrange(len(text))] = random.choice(words)
        texts.append(" ".join(text).upper() if random.random() < 0.1 else " ".join(text))
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(prints):
            group[a] = min(group[b] for b, y in enumerate(prints) if (x ^ y).bit_count() <= 3)
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    assert {n: (f"{p:016x}", g) for n, (p, g) in enumerate(zip(prints, group))} == {n: (r.fingerprint, r.component_id) for n, r in found.items()}


def test_no_documents(spark):
    empty = documents(spark, ["a"]).where("false")
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0


def brute_force(texts, size):
    first: dict[bytes, int] = {}
    encoded = [(t or "").encode() for t in texts]
    for doc_id, text in enumerate(encoded):
        for p in range(len(text) - size + 1):
            first.setdefault(text[p : p + size], doc_id)
    for doc_id, text in enumerate(encoded):
        gone = bytearray(len(text))
        for p in range(len(text) - size + 1):
            if first[text[p : p + size]] < doc_id:
                gone[p : p + size] = b"\x01" * size
        yield len(text), sum(gone), bytes(b for b, g in zip(text, gone) if not g)


@pytest.mark.parametrize("crowded", [1000, 1])
@pytest.mark.parametrize("size", [50, 8, 3])
def test_repeated_bytes_are_removed(spark, size, crowded):
    random.seed(size)
    syllables = ["th", "er", "\x00", "ç", "€", "a a "]
    passages = ["".join(random.choices(syllables, k=random.randint(5, 60))) for _ in range(10)]
    texts = ["".join(random.choices(passages + syllables, k=random.randint(0, 12))) for _ in range(100)] + ODD_TEXTS
    found = repeats.remove_repeats(documents(spark, texts), min_bytes=size, crowded=crowded, keep=["id"]).collect()
    kept = {r.doc_id: (r.n_bytes, sum(s.length for s in r.removed), bytes(r.kept)) for r in found}
    assert kept == dict(enumerate(brute_force(texts, size)))
    assert {r.id for r in found} == {"a"}


def test_blocks_grow_in_number_not_in_size(spark, monkeypatch):
    random.seed(6)
    passages = ["".join(random.choices("abcdefgh ", k=120)) for _ in range(30)]
    texts = ["".join(random.choices(passages, k=4)) for _ in range(100)]
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 1000)
    docs = documents(spark, texts)
    assert repeats.block_count(docs) == 48
    kept = {r.doc_id: (r.n_bytes, sum(s.length for s in r.removed), bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert kept == dict(enumerate(brute_force(texts, 50)))


def test_blocks_and_buckets_are_handled_in_parts(spark, monkeypatch):
    """Texts made up of shared passages in one block, with room for few runs at a time."""
    random.seed(8)
    passages = ["".join(random.choices("abcdefgh ", k=90)) for _ in range(20)]
    texts = ["".join(random.choices(passages, k=3)) for _ in range(60)]
    monkeypatch.setattr(repeats, "RUNS_AT_ONCE", 40)
    told = pa.table({"copies": pa.array([], pa.binary())})
    docs = pa.table({"id": [*range(60)], "text": texts, "block": [0] * 60})
    shared = repeats._shared_keys(repeats._name_keys(docs, told, 50, 1), 1000).append_column("copies", pa.array([b""]))
    runs = repeats._send_runs(docs, shared, 50, 1)
    first = repeats._first_documents(runs, 50)
    assert len(runs) > 5 and len(first) > 5
    kept = repeats._without_repeats(docs, first.append_column("copies", pa.array([b""] * len(first))), 50, False).to_pylist()
    assert [(r["n_bytes"], sum(s["length"] for s in r["removed"]), r["kept"]) for r in kept] == [*brute_force(texts, 50)]


def test_many_wordings_around_one_passage_are_split_in_few_blocks():
    random.seed(5)
    letters = lambda n: "".join(random.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    passage, n = letters(200), repeats.CROWDED + 200
    told = pa.table({"copies": pa.array([], pa.binary())})

    def crowded_keys(texts):
        halves = [range(0, n // 2), range(n // 2, n)]
        blocks = [pa.table({"id": list(ids), "text": [texts[i] for i in ids], "block": [b] * len(ids)}) for b, ids in enumerate(halves)]
        keys = pa.concat_tables([repeats._name_keys(block, told, 50, 1) for block in blocks])
        return b"".join(repeats._shared_keys(keys, repeats.CROWDED)["crowded"].to_pylist())

    assert crowded_keys([letters(60) + passage + letters(60) for _ in range(n)])
    assert not crowded_keys([passage] * n)
