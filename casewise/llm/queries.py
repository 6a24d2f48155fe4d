"""The text operators applied with production settings to the tables of one folder."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm import benchmarks, chat, exact, html, language, licenses, packing, prefixes, quality, repeats, search, simhash, urls
from casewise.session import reliable_checkpoint

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Words of gambling, pornography and drug sales, in the languages of the pages.
UNWANTED_WORDS = (
    "apuestas|betting|blackjack|bonus|casinos?|cialis|escorts?|gambling|glücksspiel|jackpot|"
    "nudes?|paris sportifs|poker|porno?|roulette|ruleta|sexe?|slots?|viagra|wetten|xxx"
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in at most three bits."""
    return simhash.near_duplicate_groups(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when strings of 50 bytes from earlier documents are removed."""
    kept = repeats.remove_repeats(read(spark, folder, "documents"))
    lengths = F.transform("removed", lambda span: span["length"])
    return kept.select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 2048 tokens."""
    pieces = packing.token_pieces(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item and the passage."""
    return benchmarks.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    documents = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.learn_languages(documents.where(~held_out))
    found = language.identify_languages(documents.withColumn("held_out", held_out), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, read back from the formatted text."""
    texts = chat.format_conversations(messages.withColumn("parts", chat.text_part(F.col("text"))))
    turns = chat.read_turns(F.col("formatted"))
    lines = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = chat.loss_text(F.col("formatted"), F.col("loss_spans"))
    return texts.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by fixed rules, else by what the pages of its template say.

    Pages that a rule covers are labelled by it, all others by their own text.
    """
    by_rule = F.when(F.col("rule").isin([r for r, v in URL_RULES.items() if v == "block"]), True).when(F.col("rule").isNotNull(), False)
    pages = read(spark, folder, "pages").select("page_id", "url", urls.unwanted_page(F.col("html"), UNWANTED_WORDS).alias("unwanted"))
    judged = urls.judge_urls(pages, F.coalesce(by_rule, F.col("unwanted")), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "bad_share")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = html.extract_main_text(read(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licenses.find_licenses(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances and verdict of the quality rules for every document."""
    return quality.judge_quality(read(spark, folder, "documents"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are equal but for white space, and the one of each group that stays."""
    found = exact.exact_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def digest_lists(rows: DataFrame) -> DataFrame:
    """(sequence, ends_sha256) of rows (sequence, conv_id): a digest of each sequence's ordered ids.

    Ids stream through the digest, so a list may be longer than memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []
        for batch in batches:
            for sequence, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if sequence != current:
                    done += [(current, state.hexdigest())] if state else []
                    current, state = sequence, hashlib.sha256(str(conv_id).encode())
                else:
                    state.update(f",{conv_id}".encode())
            yield pa.RecordBatch.from_pylist([{"sequence": s, "ends_sha256": d} for s, d in done], result)
            done = []
        if state:
            yield pa.RecordBatch.from_pylist([{"sequence": current, "ends_sha256": state.hexdigest()}], result)

    result = pa.schema([("sequence", pa.string()), ("ends_sha256", pa.string())])
    ordered = rows.select("sequence", "conv_id").repartition("sequence").sortWithinPartitions("sequence", "conv_id")
    return ordered.mapInArrow(digest, "sequence string, ends_sha256 string")


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The prefix trie of conversations, with a digest of the conversations that end at each node."""
    sequences = reliable_checkpoint(prefixes.conversation_sequences(turns, conversations))
    nodes = prefixes.prefix_trie(sequences)
    ended = nodes.where("sequence is not null").join(digest_lists(sequences), "sequence")
    return ended.unionByName(nodes.where("sequence is null"), allowMissingColumns=True).select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.ranked_search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
