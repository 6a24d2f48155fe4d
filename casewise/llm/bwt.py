"""Equal substrings of a set of byte strings, found through a Burrows-Wheeler transform.

The suffixes of all strings are sorted and their preceding symbols form the transform.
Common prefix lengths of neighbouring suffixes are then derived by increasing value: a
boundary of value v between suffixes X and Y puts the value v + 1 between cX and cY when
both occur as neighbours, unless a smaller value stands there already. The expansion goes breadth first and stops at the wanted length; neighbours still
without a value share at least that many bytes.
"""

from __future__ import annotations

import numpy as np


def sorted_suffixes(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of the strings, each closed by a 0, and the order of all suffixes.

    Symbols number the bytes that occur from 1, and a closing 0 ends every comparison;
    equal suffixes keep the order of their strings.
    """
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    ends = np.cumsum(lengths + 1) - 1
    raw = np.frombuffer(b"".join(strings), np.uint8)
    alphabet = np.cumsum(np.bincount(raw, minlength=256) > 0)
    symbols = np.zeros(int(ends[-1]) + 1, np.int64)
    inside = np.ones(len(symbols), bool)
    inside[ends] = False
    symbols[inside] = alphabet[raw]
    last = np.repeat(ends, lengths + 1)
    here = np.arange(len(symbols))

    bits = int(alphabet[-1]).bit_length()
    width = 63 // bits
    packed, symbol = symbols.copy(), symbols
    for step in range(1, width):
        symbol = np.where(symbol > 0, symbols[np.minimum(here + step, last)], 0)
        packed = packed << bits | symbol
    rank = _ranks(packed)
    while width < lengths.max():
        rank = _ranks(rank * len(symbols) + rank[np.minimum(here + width, last)])
        width *= 2
    return symbols, np.argsort(rank * len(symbols) + here)


def _ranks(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    ordered, rank = values[order], np.empty(len(values), np.int64)
    rank[order] = np.cumsum(np.diff(ordered, prepend=ordered[0]) != 0)
    return rank


def common_prefix_bounds(symbols: np.ndarray, order: np.ndarray, size: int) -> np.ndarray:
    """For each sorted suffix, the bytes shared with the one before it, ``size`` at most.

    Sorting the transform by symbol leads from a suffix to the one that lacks its first
    symbol. A value is one more than the least value between the two shortened suffixes.
    """
    first = symbols[order]
    shorter = np.argsort(symbols[order - 1].astype(np.uint16), kind="stable")
    shared = np.full(len(order), size, np.int32)
    shared[(first == 0) | (np.diff(first, prepend=-1) != 0)] = 0
    unknown = np.flatnonzero(shared)
    for value in range(1, size):
        bounds = np.cumsum(shared == value - 1, dtype=np.int32)
        reached = bounds[shorter[unknown]] > bounds[shorter[unknown - 1]]
        shared[unknown[reached]] = value
        unknown = unknown[~reached]
    return shared


def least_by_substring(strings: list[bytes], owners: np.ndarray, size: int) -> list[np.ndarray]:
    """For each string, the least owner of every substring of ``size`` bytes, by start.

    All strings have at least ``size`` bytes.
    """
    symbols, order = sorted_suffixes(strings)
    starts_group = common_prefix_bounds(symbols, order, size) < size
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    owner = np.repeat(owners, lengths + 1)[order]
    least = np.minimum.reduceat(owner, np.flatnonzero(starts_group))
    of_suffix = np.empty(len(order), np.int64)
    of_suffix[order] = least[np.cumsum(starts_group) - 1]
    begins = np.cumsum(lengths + 1) - lengths - 1
    return [of_suffix[b : b + n - size + 1] for b, n in zip(begins, lengths)]
