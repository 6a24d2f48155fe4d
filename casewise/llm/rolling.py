"""Hashes and minima over sliding windows, and fast lookups, as array operations."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)


def over_windows(values: np.ndarray, size: int, combine: Callable) -> np.ndarray:
    """``combine`` over every ``size`` neighbours, by doubling the width."""
    width = 1
    while 2 * width <= size:
        values, width = combine(values[:-width], values[width:]), 2 * width
    return combine(values[: width - size], values[size - width :]) if width < size else values


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two neighbouring hashes; their order matters."""
    out = left ^ (left >> np.uint64(29))
    out *= MIX
    out += right
    return out


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in an ordered array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values
