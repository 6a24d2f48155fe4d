"""Quality rules for documents: simple counts, and the distance to normal text of a language.

Each text gets two histograms: shares of character classes, and shares of the most common
words of some languages. The mean histograms of all documents labelled with a language are
its reference. A text is rejected when it is far from every reference by Jensen-Shannon
distance. Short texts have too few characters for a stable histogram and pass.

How far the words may be from a reference follows from the documents of that language: the
limit lies ``SPREADS`` standard deviations above their median distance. By chance alone,
distances grow with one over the root of the word count, so short texts get a wider limit,
taken from the same documents' distances times that root.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.llm.binding import let
from casewise.session import reliable_checkpoint

SPACES = " \t\n\x0b\f\r"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_HISTOGRAM_WORDS = 60
MAX_CHARACTER_DISTANCE = 0.25
SPREADS = 3
LEAST_LABELLED = 20

CHARACTER_CLASSES = {"upper": "[A-Z]", "digit": "[0-9]", "mark": r"[!-/:-@\[-`{-~]", "beyond_ascii": r"[^\x00-\x7F]"}

#: The most frequent words of each language that has a reference.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das"],
    "en": ["the", "of", "and", "to", "a", "in", "is", "that"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un"],
}
WORDS = sorted({word for words in COMMON_WORDS.values() for word in words})


def words_of(text: Column) -> Column:
    """Runs of characters that are not ASCII white space."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[ \t-\r]+"))


def _repeated_words(keys: Column) -> Column:
    """Words in windows that occur twice or more, from the sorted (hash, start) pairs of all windows."""
    same = lambda pair, n: F.coalesce(F.get(keys, n)["key"] == pair["key"], F.lit(False))
    repeated = F.filter(keys, lambda pair, n: same(pair, n + 1) | ((n > 0) & same(pair, n - 1)))
    starts = F.array_sort(F.transform(repeated, lambda pair: pair["start"]))
    nearer = lambda state, start: F.struct(
        (state["total"] + F.least(start - state["last"], F.lit(WINDOW_WORDS))).alias("total"), start.alias("last")
    )
    begin = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW_WORDS).alias("last"))
    return F.aggregate(starts, begin, nearer, lambda state: state["total"])


def text_counts(docs: DataFrame, id_column: str, text_column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Per document: the counts behind all rules as long columns, and both histograms as arrays of counts."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    split = docs.select(F.col(id_column), *keep, text.alias("text"), words_of(F.col(text_column).cast("string")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(1)))
    windows = let(F.col("words"), lambda words: F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS))))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counted = split.select(
        id_column,
        *keep,
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        lines.alias("lines"),
        windows.alias("windows"),
        F.length("text").alias("chars"),
        *(F.regexp_count("text", F.lit(pattern)).alias(name) for name, pattern in CHARACTER_CLASSES.items()),
        F.filter("words", lambda word: word.isin(WORDS)).alias("common"),
    )
    keys = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda key, n: F.struct(key.alias("key"), n.alias("start")))),
    )
    counted = counted.withColumn("n_dup_lines", F.size("lines") - F.size(F.array_distinct("lines"))).withColumn("keys", keys)
    numbers = {
        **{name: F.col(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines")},
        "n_repeat_words": F.when(F.col("keys").isNull(), 0).otherwise(let(F.col("keys"), _repeated_words)),
    }
    classes = [F.col(name) for name in CHARACTER_CLASSES]
    spaces, others = F.col("chars") - F.col("word_chars"), F.col("word_chars") - sum(classes, F.lit(0))
    common = F.transform(F.lit(WORDS), lambda word: F.size("common") - F.size(F.array_remove("common", word)))
    histograms = {
        "characters": F.array(*classes, spaces, others),
        "words": F.concat(common, F.array(F.col("n_words") - F.size("common"))),
    }
    return counted.select(
        id_column,
        *keep,
        *(column.cast("long").alias(name) for name, column in numbers.items()),
        *(column.cast("array<long>").alias(name) for name, column in histograms.items()),
    )


def _shares(counts: Column) -> Column:
    """A histogram's counts as shares of their total; all 0 if that is 0."""
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda total, count: total + count)
    share = lambda count, total: F.coalesce(F.try_divide(count, total), F.lit(0.0))
    return let(total, lambda total: F.transform(counts, lambda count: share(count, total)))


def jensen_shannon(shares: Column, reference: Column) -> Column:
    """The distance of two distributions, given as arrays, from 0 for equal ones to 1 for disjoint ones."""
    part = lambda share, middle: F.when(share > 0, share * F.log2(share / middle)).otherwise(0.0)
    terms = F.zip_with(shares, reference, lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, term: total + term) / 2, F.lit(0.0)))


def _upper_limit(quartiles: Sequence[float]) -> float:
    """``SPREADS`` standard deviations above the median; quartiles keep stray documents from widening it."""
    low, median, high = quartiles
    return median + SPREADS * (high - low) / 1.349


def _near_words(measured: DataFrame, languages: list[str]) -> Column:
    """Whether the words lie within the limit of some language; ``word_distances`` follows ``languages``."""
    own = F.get("word_distances", (F.array_position(F.lit(languages), F.col("_language")) - 1).cast("int"))
    quartiles = lambda distance: F.percentile_approx(distance, [0.25, 0.5, 0.75])
    spread = measured.where(~F.col("base_failed") & F.col("_language").isin(languages)).groupBy("_language")
    spread = spread.agg(F.count("*").alias("n"), quartiles(own).alias("plain"), quartiles(own * F.sqrt("n_words")).alias("scaled")).collect()
    limits = {r["_language"]: (_upper_limit(r["plain"]), _upper_limit(r["scaled"])) for r in spread if r["n"] >= LEAST_LABELLED}
    if not limits:
        return F.lit(True)
    widest = tuple(map(max, zip(*limits.values())))
    near = []
    for n, name in enumerate(languages):
        plain, scaled = limits.get(name, widest)
        near.append(F.col("word_distances")[n] <= F.greatest(F.lit(plain), scaled / F.sqrt("n_words")))
    return reduce(Column.__or__, near)


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Each document with its counts and whether it is kept.

    The base rules reject texts of fewer than ``MIN_WORDS`` words and texts whose words lie
    for more than ``MAX_REPEATED_PERCENT`` percent in repeated windows of eight words. Texts
    of at least ``MIN_HISTOGRAM_WORDS`` words must also lie near the reference of some
    language. References are means over all documents that carry the language's label and
    pass the base rules; without any, only the base rules count. A language with fewer than
    ``LEAST_LABELLED`` such documents takes the widest word limits of the others; when all
    have fewer, words are not judged. Null texts count as empty. Repeated rows each give a row. Only the three named columns are read.

    Returns (id_column, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, character_distance, word_distance, kept).
    """
    docs = docs.select(F.col(id_column), F.col(text_column), F.col(language_column).alias("_language"))
    counts = text_counts(docs, id_column, text_column, ["_language"])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counts = reliable_checkpoint(counts.withColumn("base_failed", failed))

    groups = {"character_distance": ("characters", len(CHARACTER_CLASSES) + 2), "word_distance": ("words", len(WORDS) + 1)}
    labelled = counts.where(F.col("_language").isin(list(COMMON_WORDS)) & ~F.col("base_failed"))
    labelled = labelled.select("_language", *(_shares(F.col(name)).alias(name) for name, _ in groups.values()))
    means = [F.array(*(F.avg(F.col(name)[n]) for n in range(size))).alias(name) for name, size in groups.values()]
    references = labelled.groupBy("_language").agg(*means).collect()

    def distances(name: str) -> Column:
        """From each reference; the references are one array, so the plan stays small."""
        all_means = F.lit([r[name] for r in references])
        return let(_shares(F.col(name)), lambda shares: F.transform(all_means, lambda mean: jensen_shannon(shares, mean)))

    measured = counts.withColumns({f"{distance}s": distances(name) if references else F.array(F.lit(0.0)) for distance, (name, _) in groups.items()})
    near = F.col("character_distance") <= MAX_CHARACTER_DISTANCE
    if references:
        near &= _near_words(measured, [r["_language"] for r in references])
    judged = measured.withColumns({distance: F.array_min(f"{distance}s") for distance in groups})
    return judged.select(
        id_column,
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"),
        *groups,
        (~F.col("base_failed") & ((F.col("n_words") < MIN_HISTOGRAM_WORDS) | near)).alias("kept"),
    )
