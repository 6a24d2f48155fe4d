"""Language identification in two steps: first the family, then the language within it.

Texts are described by hashed character n-grams of their words. One linear support vector
machine for each family tells it from all others. Languages of one family resemble each
other, so every two of them get a machine of their own, and the language that wins most of
these duels is chosen. Families and languages that the training rows lack are never found.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
FEATURES = 1 << 13
NGRAMS = (1, 2, 3, 4)

#: Language codes by family; a code that is missing here forms a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi".split(),
    "romance": "ca es fr gl it la oc pt ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "uralic": "et fi hu".split(),
    "turkic": "az kk ky tr tt uz".split(),
    "indic": "bn gu hi mr ne pa si ur".split(),
}


def family_of(language: str) -> str:
    code = language.lower().split("-")[0]
    return next((family for family, codes in FAMILIES.items() if code in codes), language)


def is_letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_shares(text: str | None, is_letter: np.ndarray) -> np.ndarray | None:
    """Shares of the hashed n-grams over letters and word gaps; None without a letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = is_letter[codes]
    if not letters.any():
        return None
    codes = np.where(letters, codes, np.uint32(32))
    codes = codes[letters | np.append(True, letters[:-1])]
    codes = np.concatenate([[np.uint32(32)], codes, [np.uint32(32)]]).astype(np.uint32)
    hashes, counts = codes.copy(), np.zeros(FEATURES)
    for n in NGRAMS:
        if n > 1:
            hashes = hashes[:-1] * np.uint32(0x9E3779B1) + codes[n - 1 :]
        places = (hashes * np.uint32(0x85EBCA6B)) >> np.uint32(32 - FEATURES.bit_length() + 1)
        found = np.bincount(places, minlength=FEATURES)
        counts += found / max(len(hashes), 1)
    return counts


def fit_machine(rows: np.ndarray, positive: np.ndarray, strength: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights and a final offset of a linear machine with squared hinge loss and balanced classes."""
    sign = np.where(positive, 1, -1).astype(rows.dtype)
    balance = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(rows.dtype)
    squares = np.einsum("ij,ij->i", rows, rows) + 1
    rate = rows.dtype.type(1 / (2 * (balance * squares).sum() + 2 * strength))
    weights = ahead = np.zeros(rows.shape[1] + 1, rows.dtype)
    for step in range(steps):
        short = balance * sign * np.maximum(0, 1 - sign * (rows @ ahead[:-1] + ahead[-1]))
        gradient = -2 * np.append(short @ rows, short.sum()) + rows.dtype.type(2 * strength) * ahead
        before, weights = weights, ahead - rate * gradient
        ahead = weights + rows.dtype.type(step / (step + 3)) * (weights - before)
    return weights


@dataclass
class LanguageModel:
    """Machines as columns of one table: a family each, then a pair of languages each."""

    families: list[str]
    languages: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray

    def predict(self, shares: np.ndarray | None) -> tuple[str, float]:
        if shares is None or not self.families:
            return UNKNOWN, 0.0
        margins = shares @ self.weights[:-1] + self.weights[-1]
        by_family = margins[: len(self.families)]
        odds = np.exp(2 * (by_family - by_family.max()))
        family = self.families[int(by_family.argmax())]
        duels = {pair: m for pair, m in zip(self.pairs, margins[len(self.families) :]) if pair[0] in self.languages[family]}
        wins = {name: [0, 0.0] for name in self.languages[family]}
        for (one, other), margin in duels.items():
            wins[one if margin > 0 else other][0] += 1
            wins[one][1] += margin
            wins[other][1] -= margin
        language = max(wins, key=lambda name: (*wins[name], name))
        nearest = min((abs(m) for pair, m in duels.items() if language in pair), default=np.inf)
        return language, float(1 / odds.sum() / (1 + np.exp(-2 * nearest)))


def learn_languages(
    labelled: DataFrame, text_column: str = "text", language_column: str = "lang", sample_rows: int = 2000
) -> LanguageModel:
    """Train on about ``sample_rows`` different texts, as many of each language, spread over the table.

    Rows without a language or without a letter teach nothing, and copies of a text teach
    once. Only the two named columns are read. The n-gram shares that aren't zero are
    collected, not the texts; the driver holds one table of 32 KB for each sampled text.
    """
    rows = labelled.select(F.col(text_column).cast("string").alias("text"), F.col(language_column).alias("lang"))
    rows = rows.where("lang is not null and text is not null").withColumn("key", F.xxhash64("text", F.lit("sample")))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("key").alias("n")).collect()}
    is_letter = is_letter_table()

    @F.pandas_udf("struct<places: binary, shares: binary>")
    def sparse_shares(texts: pd.Series) -> pd.DataFrame:
        found = []
        for shares in (ngram_shares(t, is_letter) for t in texts):
            places = np.flatnonzero(shares) if shares is not None else np.array([], int)
            held = shares[places] if len(places) else places
            found.append((places.astype("<u2").tobytes(), held.astype("<f4").tobytes()))
        return pd.DataFrame(found, columns=["places", "shares"])

    part = F.pmod("key", F.lit(1_000_000)) / 1_000_000
    wanted = F.lit(False)
    for name in sorted(counts):
        wanted = wanted | ((F.col("lang") == name) & (part < sample_rows / len(counts) / max(counts[name], 1)))
    sample = rows.where(wanted).groupBy("lang", "key").agg(F.first("text").alias("text"))
    sample = [r for r in sample.select("lang", "key", sparse_shares("text").alias("found")).collect() if r["found"]["places"]]
    if not sample:
        return LanguageModel([], {}, [], np.zeros((FEATURES + 1, 0)))
    sample.sort(key=lambda r: (r["lang"], r["key"]))
    table = np.zeros((len(sample), FEATURES), np.float32)
    for row, r in zip(table, sample):
        row[np.frombuffer(r["found"]["places"], "<u2")] = np.frombuffer(r["found"]["shares"], "<f4")
    labels = np.array([r["lang"] for r in sample])
    spread = np.sqrt(np.maximum(0, np.einsum("ij,ij->j", table, table) / len(table) - table.mean(axis=0) ** 2))
    scale = (1 / (spread + 1e-4) / np.sqrt(FEATURES)).astype(np.float32)
    table *= scale

    languages: dict[str, list[str]] = {}
    for name in np.unique(labels).tolist():
        languages.setdefault(family_of(name), []).append(name)
    families = sorted(languages)
    in_family = {f: np.isin(labels, languages[f]) for f in families}
    machines = [fit_machine(table, in_family[f]) for f in families]
    pairs = [pair for f in families for pair in combinations(languages[f], 2)]
    for pair in pairs:
        both = np.isin(labels, pair)
        machines.append(fit_machine(table[both], labels[both] == pair[0]))
    weights = np.stack(machines, axis=1).astype(np.float64)
    weights[:-1] *= scale[:, None]
    return LanguageModel(families, languages, pairs, weights)


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with the language of each whole text and how sure it is, from 0 to 1.

    Null texts and texts without a letter get ``und`` and 0, and so does everything when the
    model saw no labelled row. Adds (lang_pred, score); columns of these names are replaced.
    Each text is judged once, also when later filters use both columns: the function counts
    as non-deterministic, since Spark would otherwise call it again for a filter.
    """
    is_letter = is_letter_table()

    @F.arrow_udf("lang_pred string, score double")
    def of_batch(texts: pa.Array) -> pa.Array:
        found = (model.predict(ngram_shares(text.as_py(), is_letter)) for text in texts)
        names, scores = zip(*found) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    found = docs.withColumn("_found", of_batch.asNondeterministic()(F.col(text_column).cast("string")))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
