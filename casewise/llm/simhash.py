"""SimHash fingerprints of documents and the groups of near-duplicates they form.

Every text becomes one 64-bit fingerprint. Two fingerprints are linked when few bits
differ, and linked fingerprints form components. Close fingerprints are found by their
segment bit counts: the 64 bits are cut into 32 segments of two, and the counts of set bits
are the coordinates of a grid. The Manhattan distance of two such points never exceeds the
number of differing bits, so points further apart than the limit need no comparison. When
the coordinates are dealt into twice as many blocks as the limit, two points within the
limit agree fully in at least half of the blocks; fingerprints therefore meet in the grid
cells of every such choice of blocks, and only those that meet are compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.llm.components import connected_components
from casewise.session import reliable_checkpoint

SEGMENTS = 32
LOW_BITS = 0x5555555555555555
SEGMENT_MASK = 3


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned SimHash of one text; 0 when the text is null or has no word.

    Letters A-Z are lower-cased and words are runs without ASCII white space. A text
    shorter than one shingle counts as a single shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprints of a text column as signed longs."""

    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of_batch(text)


def grid_cells(max_bits: int) -> list[int]:
    """Masks over the packed segment counts, one for each choice of half of the blocks."""
    n_blocks = 2 * max_bits
    blocks = [sum(SEGMENT_MASK << 2 * s for s in range(b, SEGMENTS, n_blocks)) for b in range(n_blocks)]
    masks = [sum(chosen) for chosen in combinations(blocks, max_bits)] or [2**64 - 1]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (node, other) of different fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one row for each distinct fingerprint: long columns ``node`` and
    ``bits``. A pair can come more than once. A crowded cell is one key of the join, which
    adaptive execution splits over several tasks.
    """
    low, high = F.col("bits").bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned("bits", 1).bitwiseAND(F.lit(LOW_BITS))
    counts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    cells = F.array(*(F.lit(m) for m in grid_cells(max_bits)))
    placed = prints.select("node", "bits", counts.alias("counts"), F.posexplode(cells).alias("choice", "mask"))
    placed = placed.select("node", "bits", "choice", F.col("counts").bitwiseAND(F.col("mask")).alias("cell"))
    other = placed.select(F.col("node").alias("other"), F.col("bits").alias("other_bits"), "choice", "cell")
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))) <= max_bits
    return placed.join(other, ["choice", "cell"]).where((F.col("node") > F.col("other")) & near).select("node", "other")


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Each document with its fingerprint and the smallest id of its group.

    Documents belong to one group when a chain of fingerprints, each at most ``max_bits``
    bits from the next, leads from one to the other. Equal fingerprints are handled as one,
    however many documents share them. Null and wordless texts have fingerprint zero, which
    links like any other. Repeated rows each give a row; an empty table gives none. Only the
    two named columns are read.

    Returns (id_column, fingerprint: 16 hexadecimal digits, component_id).
    """
    prints = reliable_checkpoint(
        docs.select(F.col(id_column).cast("long").alias("id"), fingerprint_column(F.col(text_column), shingle_words).alias("bits"))
    )
    classes = reliable_checkpoint(prints.groupBy("bits").agg(F.min("id").alias("node")))
    groups = connected_components(close_pairs(classes, max_bits))
    named = classes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
