"""The stages of the corpus pipeline on documents made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from casewise.llm import benchmarks

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, _input string, _other string, lang_pred string"
WORDS = {"en": "the of and house with thing water over", "de": "der und nicht schön wasser über haus mit", "fr": "les été dans maison avec leur très eau"}


def prose(lang, n):
    return " ".join(f"{random.choice(WORDS[lang].split())}{random.choice(['', 's', 'en', 'er'])}" for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(n, t, lang, "s", len(t or ""), "a", "b", "c") for n, (t, lang) in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    random.seed(9)
    return [(prose(lang, random.randint(40, 90)), lang) for _ in range(40) for lang in WORDS]


def test_language_stage_drops_what_has_no_language(spark, texts):
    docs = documents(spark, [*texts, (prose("de", 60), None), (None, "en"), ("12 34 !", "fr"), ("", None)])
    kept = {r.doc_id: r for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert set(kept) == set(range(len(texts) + 1))
    assert kept[len(texts)].lang == "de" and tuple(kept[0])[5:] == ("a", "b", "c")
    unlabelled = docs.withColumn("lang", docs["lang"].substr(9, 1)).where("lang is null")
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == 2


def test_language_stage_judges_each_text_once(spark, texts, capsys):
    corpus_pipeline.keep_known_languages(spark, documents(spark, texts), "").explain()
    plan = capsys.readouterr().out
    assert sum(line.lstrip(" :+-").startswith("ArrowEvalPython") for line in plan.splitlines()) == 1


def test_near_duplicate_stage_keeps_one_of_each_group(spark, texts):
    docs = documents(spark, [*texts[:20], texts[3], texts[3], (None, None), ("", None)])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs.union(docs.where("doc_id = 5")), "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(20), 22]


def test_passage_stage_cuts_what_an_earlier_document_holds(spark, texts):
    shared = prose("fr", 70)
    docs = documents(spark, [(f"{texts[0][0]} {shared}", "en"), (f"{texts[1][0]} {shared}", "de"), (shared, "fr"), (None, None)])
    kept = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert set(kept) == {0, 1} and kept[0].text == f"{texts[0][0]} {shared}"
    assert kept[1].text.strip() == texts[1][0].strip() and kept[1].n_chars == len(kept[1].text) and kept[1]._other == "b"


def test_benchmark_stage_and_whole_run(spark, texts, tmp_path):
    docs = documents(spark, [*texts, (f"{texts[0][0]} {prose('de', 30)}", "en"), (None, None)])
    spark.createDataFrame([(1, texts[0][0])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = corpus_pipeline.drop_benchmark_documents(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in left.collect()) == [*range(1, len(texts)), len(texts) + 1]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} <= set(range(1, len(texts) + 1)) and len({r.doc_id for r in packed}) > 100


def test_benchmark_slices_do_not_change_the_result(spark, texts, monkeypatch):
    random.seed(3)
    items, same = [], set()
    for text, _ in texts[:30]:
        words = text.split()[:30]
        items.append(" ".join(words[:10] + texts[0][0].split()[:20]) if random.random() < 0.5 else " ".join(words))
    changed = []
    for item in items * 4:
        words = item.split()
        for _ in range(random.randint(0, 2)):
            words[random.randrange(len(words))] = "x"
        if words == item.split():
            same.add((len(changed), items.index(item)))
        changed.append((f"{prose('en', 20)} {' '.join(words)} {prose('de', 20)}", "en"))
    docs, benchmark = documents(spark, changed), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    once = {tuple(r)[:2]: round(r.similarity, 9) for r in benchmarks.contaminated(docs, benchmark).collect()}
    monkeypatch.setattr(benchmarks, "SLICE_BYTES", 1000)
    assert {tuple(r)[:2]: round(r.similarity, 9) for r in benchmarks.contaminated(docs, benchmark).collect()} == once
    assert same and same <= set(once)
