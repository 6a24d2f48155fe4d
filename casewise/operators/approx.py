"""Summaries of large tables: duration quantiles, distinct people, busiest attorneys.

Quantiles are read from counts per duration, which stay few however many cases there are.
Distinct people and the busiest attorneys come from Spark's mergeable sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise.functions.dates import duration_days, parse_date

QUANTILES: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_case_duration_quantiles(cases: DataFrame) -> DataFrame:
    """Per case type: n and the nearest-rank quantiles of case duration in days."""
    days = duration_days(parse_date("cas_open_date"), parse_date("cas_closed_date"))
    counts = (
        cases.distinct()
        .filter(F.col("cas_case_status") == "C")
        .select(F.col("cas_case_detail").alias("case_type"), days.alias("d"))
        .filter(F.col("d").isNotNull())
        .groupBy("case_type", "d")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    by_type = Window.partitionBy("case_type")
    ranked = counts.withColumns({"n": F.sum("c").over(by_type), "upto": F.sum("c").over(by_type.orderBy("d"))})

    def value_at(p: float):
        rank = F.greatest(F.lit(1), F.round(F.lit(p) * F.col("n")))
        return F.min(F.when(F.col("upto") >= rank, F.col("d"))).cast("int").alias(f"p{round(100 * p)}")

    return ranked.groupBy("case_type").agg(F.max("n").alias("n"), *map(value_at, QUANTILES))


def approx_distinct_people(cases: DataFrame, log_entries: int = 14) -> DataFrame:
    """Per case type and close year: exact cases and distinct people.

    People are exact up to 2 ** ``log_entries`` in a group and within about two percent beyond.
    """
    rows = cases.filter(F.col("cas_case_status") == "C").select(
        F.col("cas_case_detail").alias("case_type"),
        F.year(parse_date("cas_closed_date")).alias("close_year"),
        "cas_file_number",
        "cas_aliasid",
    )
    return rows.filter(F.col("close_year").isNotNull()).groupBy("case_type", "close_year").agg(
        F.count_distinct("cas_file_number").alias("cases"),
        F.coalesce(F.expr(f"theta_sketch_estimate(theta_sketch_agg(cas_aliasid, {log_entries}))"), F.lit(0)).cast("bigint").alias("people"),
    )


def approx_top_event_attorneys(case_events: DataFrame, top: int = 20, tracked: int = 10_000) -> DataFrame:
    """The attorneys on most events, estimated with ``tracked`` counters."""
    named = case_events.filter(F.col("evt_attorney").isNotNull())
    found = named.agg(F.expr(f"approx_top_k(evt_attorney, {top}, {tracked})").alias("items"))
    order = Window.orderBy(F.desc("estimate"), "attorney")
    return (
        found.select(F.inline("items").alias("attorney", "estimate"))
        .select(F.row_number().over(order).cast("int").alias("rank"), "attorney", F.col("estimate").cast("bigint").alias("estimate"))
    )
