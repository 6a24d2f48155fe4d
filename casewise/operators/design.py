"""The stratified survey design: one unit per person, strata, allocation, draw, mailing list.

Units are people, each represented by their latest case in the cleaned frame. The
allocation runs on the stratum table (eight rows for three yes/no factors), so it is
computed on the driver from one aggregation; the draw takes, per stratum, the first
rows in seeded hash order, which plans as a per-partition top-n and one merge.
"""

from __future__ import annotations

import math
from fractions import Fraction
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise.functions.text import flag_when
from casewise.operators.sampling import draw_hash

STRATUM: tuple[str, ...] = ("felony", "female", "trial")


def representative_order() -> list:
    """Latest case first: close date (NULL lowest), case id as text, then service dates NULL first."""
    return [
        F.desc_nulls_last("case_close_date"),
        F.desc_nulls_last("case_id"),
        F.asc_nulls_first("sw_assign_date"),
        F.asc_nulls_first("inv_assign_date"),
    ]


PERSON_LEVEL_COLUMNS: tuple[str, ...] = (
    "person_id", "case_id", "case_close_date", "case_type", "gender", "language", "went_to_trial", "indicted",
    "cases", "frame_rows",
)


def person_level_frame(clean: DataFrame, keep_all: bool = False) -> DataFrame:
    """One row per person: their representing (latest) case row, with case and row counts.

    A person's frame rows are few (their eligible cases times service dates), so a
    window per person is bounded.
    """
    per_person = Window.partitionBy("person_id")
    ranked = clean.withColumns(
        {
            "_rank": F.row_number().over(per_person.orderBy(*representative_order())),
            "frame_rows": F.count(F.lit(1)).over(per_person).cast("bigint"),
            "cases": F.size(F.collect_set("case_id").over(per_person)).cast("bigint"),
        }
    )
    extra = [c for c in clean.columns if c not in PERSON_LEVEL_COLUMNS] if keep_all else []
    return ranked.filter(F.col("_rank") == 1).select(*PERSON_LEVEL_COLUMNS, *extra)


def with_strata(units: DataFrame) -> DataFrame:
    """Felony, female and trial indicators of each unit; NULL counts as false."""
    return units.withColumns(
        {
            "felony": F.coalesce(F.col("case_type") == "FELONY", F.lit(False)),
            "female": F.coalesce(F.col("gender") == "F", F.lit(False)),
            "trial": F.coalesce(F.col("went_to_trial") == 1, F.lit(False)),
        }
    )


def largest_remainder(
    sizes: dict[tuple, int], weights: dict[tuple, float], total: int
) -> dict[tuple, int]:
    """Allocate ``total`` in proportion to ``weights``, capped at ``sizes``, by largest remainder.

    Remainders are compared exactly, so equal ones go by stratum key.
    """
    if total >= sum(sizes.values()):
        return dict(sizes)
    weights = {k: Fraction(w) for k, w in weights.items()}
    fixed: dict[tuple, int] = {}
    remaining = total
    while True:
        open_keys = sorted(k for k in sizes if k not in fixed)
        x_sum = sum(weights[k] for k in open_keys)
        if not open_keys:
            return fixed
        shares = {k: (remaining * weights[k] / x_sum if x_sum > 0 else Fraction(0)) for k in open_keys}
        alloc = {k: math.floor(shares[k]) for k in open_keys}
        leftover = remaining - sum(alloc.values())
        by_fraction = sorted(open_keys, key=lambda k: (-(shares[k] - alloc[k]), k))
        for k in by_fraction[:leftover]:
            alloc[k] += 1
        over = [k for k in open_keys if alloc[k] > sizes[k]]
        if not over:
            return {**fixed, **alloc}
        for k in over:
            fixed[k] = sizes[k]
            remaining -= sizes[k]


def allocate(
    units: DataFrame, total: int = 600, female_factor: float = 2.0, trial_factor: float = 2.0,
    rates: dict[tuple, float] | None = None,
) -> DataFrame:
    """Stratum sizes and sample allocation (a table of at most eight rows)."""
    sizes_df = with_strata(units).groupBy(*STRATUM).agg(F.count(F.lit(1)).alias("stratum_size"))
    sizes = {tuple(r[c] for c in STRATUM): r["stratum_size"] for r in sizes_df.collect()}
    weights = {
        k: n * (female_factor if k[1] else 1.0) * (trial_factor if k[2] else 1.0) / (rates or {}).get(k, 1.0)
        for k, n in sizes.items()
    }
    alloc = largest_remainder(sizes, weights, total)
    rows = [(*k, sizes[k], alloc[k]) for k in sorted(sizes)]
    return units.sparkSession.createDataFrame(
        rows, "felony boolean, female boolean, trial boolean, stratum_size bigint, allocation bigint"
    )


def stratified_draw(units: DataFrame, allocation: DataFrame, seed: int) -> DataFrame:
    """Per stratum, the first ``allocation`` people in seeded hash order."""
    strata = with_strata(units).withColumn("_draw", draw_hash(seed, "stratum", [*STRATUM, "person_id"]))
    parts = []
    for r in allocation.collect():
        if r["allocation"] <= 0:
            continue
        cond = reduce(lambda a, b: a & b, [F.col(c) == r[c] for c in STRATUM])
        parts.append(strata.filter(cond).orderBy("_draw", "person_id").limit(int(r["allocation"])))
    if not parts:
        return units.sparkSession.createDataFrame(
            [], "person_id string, case_id string, felony boolean, female boolean, trial boolean"
        )
    return reduce(DataFrame.unionByName, parts).select("person_id", "case_id", *STRATUM)


def appearance_counts(case_ids: DataFrame, case_events: DataFrame, purposes: Sequence[str]) -> DataFrame:
    """Distinct dated appearances per given case."""
    from casewise.functions.dates import parse_date

    return (
        case_events.filter(F.col("evt_purpose").isin(*purposes))
        .select(F.col("evt_file_number").alias("case_id"), parse_date("evt_event_date").alias("d"))
        .filter(F.col("d").isNotNull())
        .join(case_ids, "case_id", "left_semi")
        .groupBy("case_id")
        .agg(F.count_distinct("d").alias("appearances"))
    )


MAILING_COLUMNS: tuple[str, ...] = (
    "survey_id", "person_id", "case_id", "first_name", "last_name", "street", "city", "state", "zipcode", "phone",
    "assigned_attorney", "top_charge_desc", "final_charge_desc", "appearances", "custody", "gender", "language",
)


def mailing_list(
    drawn: DataFrame,
    units: DataFrame,
    identity: DataFrame,
    latest_address: DataFrame,
    appearances: DataFrame,
    custody: DataFrame,
) -> DataFrame:
    """Contact row per drawn person, numbered by person id (a sample of bounded size)."""
    rep = units.select("person_id", "case_id", "assigned_attorney", "top_charge_desc", "final_charge_desc", "gender", "language")
    addr = latest_address.select(
        "person_id", F.col("adr_street1").alias("street"), F.col("adr_city").alias("city"),
        F.col("adr_state").alias("state"), F.col("adr_zipcode").alias("zipcode"), F.col("adr_ph_number").alias("phone"),
    )
    out = (
        drawn.select("person_id", "case_id")
        .join(rep, ["person_id", "case_id"], "left")
        .join(identity.select("person_id", "first_name", "last_name"), "person_id", "left")
        .join(addr, "person_id", "left")
        .join(appearances, "case_id", "left")
        .join(custody.select(F.col("snt_file_number").alias("case_id"), "custody"), "case_id", "left")
    )
    return out.select(
        F.row_number().over(Window.orderBy("person_id")).cast("int").alias("survey_id"),
        "person_id", "case_id", "first_name", "last_name", "street", "city", "state", "zipcode", "phone",
        "assigned_attorney", "top_charge_desc", "final_charge_desc",
        F.coalesce(F.col("appearances"), F.lit(0)).cast("bigint").alias("appearances"),
        F.coalesce(F.col("custody"), F.lit("none")).alias("custody"),
        "gender", "language",
    )
