"""Profiles of the cleaned frame and ordered views: counts, summaries, histograms, previews.

Summaries aggregate in one pass per table. Quantiles are exact (Spark's percentile
keeps a count per distinct value, so memory follows the number of distinct days,
not rows). Global positions come from a range-partitioned sort with per-partition
offsets, never from a single-partition window over the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.functions.dates import age_years
from casewise.session import reliable_checkpoint

STATISTICS: tuple[str, ...] = ("count", "mean", "std", "min", "q25", "q50", "q75", "max")


def summary_aggregates(value: str = "value") -> list[Column]:
    """count, mean, sample std, min, quartiles (linear interpolation) and max of ``value``."""
    v = F.col(value).cast("double")
    q = F.percentile(v, [0.25, 0.5, 0.75])
    return [
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        q.alias("_q"),
        F.max(v).alias("max"),
    ]


def _finish_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(
        *keys,
        F.col("count").cast("bigint").alias("count"),
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        "max",
    )


def ranked_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows from 1 within each partition (used on small aggregated results)."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def case_type_counts(clean: DataFrame) -> DataFrame:
    """Frame rows per non-NULL case type, numbered from the smallest count."""
    counts = clean.filter(F.col("case_type").isNotNull()).groupBy("case_type").agg(F.count(F.lit(1)).alias("rows"))
    return ranked_within(counts, [], [F.col("rows").asc(), F.col("case_type").asc()])


VALUE_COUNT_COLUMNS: tuple[str, ...] = ("language", "gender", "non_citizen", "went_to_trial", "assigned_attorney")


def as_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (column_name, value as text) of every input row; NULL values kept."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("_kv")
    ).select("_kv.column_name", "_kv.value")


def frame_value_counts(clean: DataFrame, columns: Sequence[str] = VALUE_COUNT_COLUMNS) -> DataFrame:
    """Frequencies of each non-NULL value of the profiled columns, most frequent first."""
    counts = (
        as_long(clean, columns).filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
            F.count(F.lit(1)).alias("count")
        )
    )
    return ranked_within(counts, ["column_name"], [F.col("count").desc(), F.col("value").asc()])


def case_duration_by_type(clean: DataFrame) -> DataFrame:
    """Summary statistics of case duration per case type, every frame row counting."""
    rows = clean.filter(F.col("case_type").isNotNull() & F.col("age_of_case").isNotNull())
    return _finish_summary(rows.groupBy("case_type").agg(*summary_aggregates("age_of_case")), ["case_type"])


NUMERIC_COLUMNS: tuple[str, ...] = (
    "non_citizen", "only_acd", "case_dismissed", "sentenced_to_incarceration", "time_served",
    "conditional_discharge", "sw_assigned", "investigator_assigned", "age_of_case", "went_to_trial",
)


def frame_numeric_summary(clean: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """The eight statistics for every numeric column, all-NULL columns included."""
    long = clean.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("_kv")
    ).select("_kv.column_name", "_kv.value")
    every_column = long.sparkSession.createDataFrame([(c, None) for c in columns], "column_name string, value double")
    return _finish_summary(long.unionByName(every_column).groupBy("column_name").agg(*summary_aggregates("value")), ["column_name"])


def client_age_histogram(clean: DataFrame, bins: int = 10) -> DataFrame:
    """Ages at case opening in ``bins`` equal-width bins between the smallest and largest age."""
    ages = clean.select(age_years("dob", "case_open_date").alias("age")).filter(F.col("age").isNotNull())
    bounds = ages.agg(F.min("age").alias("lo"), F.max("age").alias("hi")).first()
    spark = clean.sparkSession
    if bounds is None or bounds["lo"] is None:
        lo, width = 0.0, 0.1
        counts = spark.createDataFrame([], "bin int, rows bigint")
    else:
        lo, hi = float(bounds["lo"]), float(bounds["hi"])
        if lo == hi:
            lo, width = lo - 0.5, 0.1
        else:
            width = (hi - lo) / bins
        index = F.least(F.floor((F.col("age") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
        counts = ages.groupBy(index.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return edges.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).cast("double").alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).cast("double").alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


PREVIEW_ORDER: tuple[str, ...] = (
    "case_id", "sw_assign_date", "inv_assign_date", "case_close_date", "person_id", "docket_number", "indictment_number",
)
PREVIEW_COLUMNS: tuple[str, ...] = (
    "case_id", "person_id", "sw_assign_date", "inv_assign_date", "case_close_date", "docket_number",
    "indictment_number", "case_type",
)


def frame_preview(clean: DataFrame, n: int = 5, offset: int = 0) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + n`` of the frame in its stated order, numbered.

    Only ``offset + n`` rows leave the tasks: each partition keeps its own top rows
    and one merge picks the window.
    """
    order = [F.asc_nulls_first(c) for c in PREVIEW_ORDER]
    top = clean.select(*PREVIEW_COLUMNS).orderBy(*order).limit(offset + n)
    numbered = ranked_within(top, [], order)
    return numbered.filter(F.col("position") > offset).select("position", *PREVIEW_COLUMNS)


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number all rows from 1 in a total order, at any size.

    The rows are range-partitioned and sorted, written once (so both passes see the
    same rows), counted per partition, and numbered by the partition's offset plus
    the row's index within it. Only one count per partition reaches the driver.
    """
    tagged = reliable_checkpoint(df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_row"), 33)
    sizes = sorted((r["p"], r["n"]) for r in tagged.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect())
    starts, total = {}, 0
    for p, count in sizes:
        starts[p] = total
        total += count
    offsets = df.sparkSession.createDataFrame(list(starts.items()) or [(0, 0)], "p long, start long")
    within = F.col("_row") - F.shiftleft(part, 33)
    return (
        tagged.join(F.broadcast(offsets), part == F.col("p"))
        .withColumn(name, (F.col("start") + within + 1).cast("bigint"))
        .drop("_row", "p", "start")
    )


def ordered_case_list(eligible: DataFrame) -> DataFrame:
    """Eligible cases numbered by case type, file number as text, close date and attorney."""
    order = [
        F.asc_nulls_last("case_type"),
        F.asc_nulls_last("cas_file_number"),
        F.asc_nulls_last("case_close_date"),
        F.asc_nulls_last("assigned_attorney"),
    ]
    cols = eligible.select("case_type", "cas_file_number", "case_close_date", "assigned_attorney")
    return with_global_position(cols, order).select(
        "position", "case_type", "cas_file_number", "case_close_date", "assigned_attorney"
    )


COMPARE_COLUMNS: tuple[str, ...] = ("gender", "non_citizen", "language", "went_to_trial")


def compare_sample(clean: DataFrame, sample: DataFrame, columns: Sequence[str] = COMPARE_COLUMNS) -> DataFrame:
    """Shares of each value in the frame and in the sample, and their difference."""

    def shares(df: DataFrame, prefix: str) -> DataFrame:
        counts = as_long(df, columns).filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows")
        )
        total = F.sum(f"{prefix}_rows").over(Window.partitionBy("column_name"))
        return counts.withColumn(f"{prefix}_share", (F.col(f"{prefix}_rows") / total).cast("double"))

    frame = shares(clean, "frame")
    drawn = shares(sample, "sample")
    joined = frame.join(drawn, ["column_name", "value"], "left")
    has_sample = F.sum(F.coalesce(F.col("sample_rows"), F.lit(0))).over(Window.partitionBy("column_name")) > 0
    sample_share = F.when(has_sample, F.coalesce(F.col("sample_share"), F.lit(0.0)))
    return joined.select(
        "column_name",
        "value",
        F.col("frame_rows").cast("bigint").alias("frame_rows"),
        "frame_share",
        F.coalesce(F.col("sample_rows"), F.lit(0)).cast("bigint").alias("sample_rows"),
        sample_share.alias("sample_share"),
        (sample_share - F.col("frame_share")).alias("difference"),
    )


def multiset_diff(expected: DataFrame, actual: DataFrame, n_buckets: int = 4096) -> DataFrame:
    """Rows whose copies differ between ``expected`` and ``actual``, NULL equal to NULL.

    Rows are dealt into buckets by their hash, and each side's rows and the sums of their
    hashes are compared by bucket. Buckets with equal sums hold equal rows and are skipped;
    only the rows of the others are grouped and counted. Grouping treats NULLs as equal.
    """
    cols = expected.columns
    both = expected.select(*cols, F.lit(1).alias("_e"), F.lit(0).alias("_a")).unionByName(
        actual.select(*cols, F.lit(0).alias("_e"), F.lit(1).alias("_a"))
    )
    nulls = [F.isnull(c) for c in cols]
    both = both.withColumn("_bucket", F.pmod(F.xxhash64(*cols, *nulls), F.lit(n_buckets)))
    digest = F.xxhash64(F.lit("digest"), *cols, *nulls)
    halves = (F.shiftrightunsigned(digest, 32), digest.bitwiseAND(F.lit(0xFFFFFFFF)))
    sign = F.col("_e") - F.col("_a")
    sums = both.groupBy("_bucket").agg(F.sum(sign).alias("n"), *(F.sum(sign * half).alias(f"half{i}") for i, half in enumerate(halves)))
    unequal = F.broadcast(sums.where("n <> 0 or half0 <> 0 or half1 <> 0").select("_bucket"))
    counted = both.join(unequal, "_bucket", "left_semi").groupBy(*cols).agg(F.sum("_e").alias("_e"), F.sum("_a").alias("_a"))
    return counted.filter(F.col("_e") != F.col("_a")).select(
        F.when(F.col("_e") > F.col("_a"), F.lit("missing")).otherwise(F.lit("extra")).alias("side"),
        F.abs(F.col("_e") - F.col("_a")).cast("bigint").alias("copies"),
        *cols,
    )
