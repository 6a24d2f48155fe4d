"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that its predecessor left, stored as Parquet, and all but
the last return the columns of ``documents`` again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm import benchmarks, language, packing, queries, repeats, simhash
from casewise.session import output_dir

LEAST_SCORE = 0.5

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, and write the language of those that lack it.

    Null texts, texts without letters and texts with a score below ``LEAST_SCORE`` go. A table
    without any labelled document teaches no language and is left as it is.
    """
    model = language.learn_languages(docs)
    if not model.families:
        return docs
    found = language.identify_languages(docs.withColumn("_input", F.struct("*")), model)
    known = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    values = {"lang": F.coalesce("_input.lang", "lang_pred")}
    return known.select(*(values.get(c, F.col(f"_input.`{c}`")).alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicates, keep the document with the smallest id.

    Rows without an id stay, since nothing tells them apart; rows that repeat an id are
    reduced to one.
    """
    groups = simhash.near_duplicate_groups(docs.select("doc_id", "text"))
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    left = docs.join(kept, "doc_id", "left_semi")
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(once).unionByName(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents with nothing left go.

    ``n_chars`` follows the shortened text.
    """
    texts = docs.withColumn("_other", F.struct(*(F.col(c) for c in docs.columns if c not in ("doc_id", "text"))))
    kept = repeats.remove_repeats(texts.select("doc_id", "text", "_other"), as_text=True, keep=["_other"])
    kept = kept.where(F.trim("kept") != "").select("doc_id", F.col("kept").alias("text"), "_other.*")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    found = benchmarks.contaminated(docs, queries.read(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of the documents, with their ids and their places in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, queries.tokenizer_file("word_bpe_49k.json")))


STAGES: list[tuple[str, Stage]] = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_documents),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is stored before the next one."""
    docs = queries.read(spark, folder, "documents")
    base = output_dir(spark, "corpus", spark.sparkContext.applicationId)
    number = spark.sql("select uuid()").first()[0]
    for place, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}/{place}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
