"""A value that an expression uses many times, computed once a row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of the value. The optimizer can't copy the value into functions on arrays."""
    return F.element_at(F.transform(F.array(value), body), 1)
