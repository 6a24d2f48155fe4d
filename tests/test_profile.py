"""Frame profiles and ordered views: SQL agreement, a brute-force histogram, laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from casewise.operators import profile as ops
from casewise.plans import profile

def brute_histogram(ages: list[int], bins: int = 10):
    lo, hi = min(ages), max(ages)
    if lo == hi:
        lo, width = lo - 0.5, 0.1
    else:
        width = (hi - lo) / bins
    counts = [0] * bins
    for a in ages:
        counts[min(int(math.floor((a - lo) / width)), bins - 1)] += 1
    return counts


@pytest.mark.parametrize("ages", [[30], [18, 19, 20, 44, 80, 80], list(range(18, 91))])
def test_histogram_against_brute_force(spark, ages):
    rows = [(f"{2000 - a}-01-01", "2000-06-01") for a in ages] + [(None, "2000-06-01")]
    clean = spark.createDataFrame(rows, "dob string, case_open_date string").select(
        F.to_date("dob").alias("dob"), F.to_date("case_open_date").alias("case_open_date")
    )
    out = sorted((r.bin, r.rows) for r in ops.client_age_histogram(clean).collect())
    assert [b for b, _ in out] == list(range(1, 11))
    assert [n for _, n in out] == brute_histogram(ages)


def test_global_positions_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select(((F.col("id") * 7919) % 5000).alias("k"))
    out = ops.with_global_position(df, [F.col("k")]).collect()
    assert sorted((r.position, r.k) for r in out) == [(i + 1, i) for i in range(5000)]


def test_sample_shares_sum_to_one(spark, medium_dir):
    rows = profile.compare_sample(spark, medium_dir).collect()
    for column in {r.column_name for r in rows}:
        mine = [r for r in rows if r.column_name == column]
        assert abs(sum(r.frame_share for r in mine) - 1) < 1e-9
        assert abs(sum(r.sample_share for r in mine) - 1) < 1e-9
        assert all(r.sample_rows <= r.frame_rows for r in mine)


def test_differing_copies_of_rows(spark):
    rows = [("a", None), (None, "a"), ("a", None), ("b", "b"), (None, None), *[("c", str(n)) for n in range(50)]]
    changed = [("a", None), (None, "a"), (None, "a"), ("b", "b"), ("b", "b"), *[("c", str(n)) for n in range(50)]]
    one, other = (spark.createDataFrame(r, "x string, y string") for r in (rows, changed))
    for n_buckets in (1, 4096):
        found = {(r.side, r.copies, r.x, r.y) for r in ops.multiset_diff(one, other, n_buckets).collect()}
        assert found == {("missing", 1, "a", None), ("extra", 1, None, "a"), ("extra", 1, "b", "b"), ("missing", 1, None, None)}
    assert ops.multiset_diff(one, one).count() == 0
