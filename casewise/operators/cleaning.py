"""Cleaning of the sampling frame into the flat table the sample is drawn from.

Steps, in order: flatten the arrays; keep local cases (docket pattern) and rows with
an identifier; move misfiled docket and indictment numbers back; rewrite short
indictment forms; fill the service flags; add duration, trial and indictment flags.
The docket test runs on the original values, before any repair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.functions.dates import duration_days
from casewise.functions.text import contains_text, flag_when, matches_pattern, normalize_indictment

CLEAN_COLUMNS: tuple[str, ...] = (
    "client_names", "person_id", "dob", "language", "race", "gender", "ethnicity",
    "non_citizen", "case_id", "docket_number", "indictment_number", "assigned_attorney",
    "case_open_date", "case_close_date", "case_type", "top_charge", "top_charge_desc",
    "top_charge_type", "final_charge", "final_charge_desc", "final_charge_type", "only_acd",
    "case_dismissed", "sentenced_to_incarceration", "time_served", "conditional_discharge",
    "sw_assigned", "sw_assign_date", "investigator_assigned", "inv_assign_date",
    "age_of_case", "went_to_trial", "social_work_referral", "investigation_referral",
    "age_group", "indicted", "currently_incarcerated",
)

# A local docket: a digit, N, any number of Y, a digit (so "2017NY0001" and "1N2").
LOCAL_DOCKET_PATTERN = "[0-9]NY*[0-9]"
# Columns kept as NULL placeholders for later enrichment.
PLACEHOLDER_COLUMNS: tuple[str, ...] = (
    "social_work_referral", "investigation_referral", "age_group", "currently_incarcerated",
)


def flatten_arrays(frame: DataFrame) -> DataFrame:
    """First gender; races, languages and names joined with ', '; 'Hispanic' for H."""
    return frame.withColumns(
        {
            "gender": F.get(F.col("gender"), 0),
            "race": F.array_join("race", ", "),
            "language": F.array_join("language", ", "),
            "client_names": F.array_join("client_names", ", "),
            "ethnicity": F.when(F.array_contains("ethnicity", "H"), F.lit("Hispanic")),
        }
    )


def is_local_docket(docket: Column) -> Column:
    return (
        docket.isNull()
        | matches_pattern(docket, LOCAL_DOCKET_PATTERN)
        | contains_text(docket, "CN")
        | contains_text(docket, "/")
    )


def in_jurisdiction(frame: DataFrame) -> DataFrame:
    """Keep a NULL docket or one that looks local."""
    return frame.filter(is_local_docket(F.col("docket_number")))


def has_identifier(frame: DataFrame) -> DataFrame:
    """Drop rows whose docket and indictment are both NULL."""
    return frame.filter(F.col("docket_number").isNotNull() | F.col("indictment_number").isNotNull())


def misfiled_indictment(docket: Column) -> Column:
    """A docket holding an indictment number ('/' or '-')."""
    return contains_text(docket, "/") | contains_text(docket, "-")


def misfiled_docket(indictment: Column) -> Column:
    """An indictment holding a docket number ('NY')."""
    return contains_text(indictment, "NY")


def move_misfiled_identifiers(frame: DataFrame) -> DataFrame:
    """Swap misfiled values back; both new columns are computed from the original values."""
    d, i = F.col("docket_number"), F.col("indictment_number")
    a, b = misfiled_indictment(d), misfiled_docket(i)
    return frame.withColumns(
        {
            "indictment_number": F.when(a, d).when(b, F.lit(None)).otherwise(i),
            "docket_number": F.when(b & (d.isNull() | a), i).when(a, F.lit(None)).otherwise(d),
        }
    )


def with_trial_flag(frame: DataFrame, trials: DataFrame) -> DataFrame:
    """1 if the indictment or the docket is in the trial list, else 0; adds no rows.

    Most cases lack an indictment. Each such row joins on a key of its own, which a
    trial's number never counts for, so that they spread over all tasks.
    """
    missing = F.concat(F.lit("none "), F.xxhash64(*frame.columns).cast("string"))
    has = {c: F.col(c).isNotNull() for c in ("indictment_number", "docket_number")}
    keyed = frame.withColumns({f"_{c}": F.coalesce(c, missing) for c in has})
    tried_indictments = (
        trials.select(F.col("indictment").alias("_indictment_number"))
        .filter(F.col("_indictment_number").isNotNull())
        .distinct()
        .withColumn("_tried_by_indictment", F.lit(1))
    )
    tried_dockets = (
        trials.select(F.col("docket").alias("_docket_number"))
        .filter(F.col("_docket_number").isNotNull())
        .distinct()
        .withColumn("_tried_by_docket", F.lit(1))
    )
    return (
        keyed.join(tried_indictments, "_indictment_number", "left")
        .join(tried_dockets, "_docket_number", "left")
        .withColumn(
            "went_to_trial",
            flag_when(
                (has["indictment_number"] & F.col("_tried_by_indictment").isNotNull())
                | (has["docket_number"] & F.col("_tried_by_docket").isNotNull())
            ),
        )
        .drop("_indictment_number", "_docket_number", "_tried_by_indictment", "_tried_by_docket")
    )


def clean_frame(frame: DataFrame, trials: DataFrame) -> DataFrame:
    """The flat, repaired frame with duration, trial and indictment flags (37 columns)."""
    flat = has_identifier(in_jurisdiction(flatten_arrays(frame)))
    repaired = move_misfiled_identifiers(flat).withColumn(
        "indictment_number", normalize_indictment("indictment_number")
    )
    enriched = repaired.fillna(0, subset=["sw_assigned", "investigator_assigned"]).withColumns(
        {
            "age_of_case": duration_days("case_open_date", "case_close_date"),
            "indicted": F.col("indictment_number").isNotNull(),
            **{c: F.lit(None).cast("string") for c in PLACEHOLDER_COLUMNS},
        }
    )
    return with_trial_flag(enriched, trials).select(*CLEAN_COLUMNS)
