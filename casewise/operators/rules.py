"""Every case row annotated with the outcome of each eligibility rule.

None of the exclusion rules depends on the window: open cases, transfers, attorneys
at appearances and mental-health outcomes are read over the whole history. So one
annotated table answers any number of windows: a window is only a filter on the
close date. Reports over several windows (the funnel, the window comparison,
monthly snapshots) annotate once and aggregate conditionally in a single pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.config import DEFAULT_RULES, EligibilityRules
from casewise.functions.dates import as_date_literal, months_before, parse_date
from casewise.operators import cohort

FILE = cohort.FILE
PERSON = cohort.PERSON

# Exclusion reasons in the order the rules are applied.
REASONS: tuple[str, ...] = (
    "not closed",
    "outside window",
    "open case",
    "transferred",
    "not single attorney",
    "mental health",
)
ELIGIBLE = "eligible"


def _key_flag(keys: DataFrame, key: str, name: str) -> DataFrame:
    return keys.select(key).distinct().withColumn(name, F.lit(True))


def annotate_rules(
    cases: DataFrame,
    dispositions: DataFrame,
    case_events: DataFrame,
    rules: EligibilityRules = DEFAULT_RULES,
) -> DataFrame:
    """Distinct case rows with ``_close`` (parsed close date) and one boolean per rule.

    ``_open_client``, ``_transferred``, ``_multi_attorney`` and ``_flagged`` are True
    when the rule excludes the row. File-number rules join first and person rules
    second, so each pair of joins shares a partitioning.
    """
    rows = cases.distinct()
    outcomes = cohort.file_outcomes(dispositions, rules)
    open_people = _key_flag(cohort.people_with_open_cases(cases), PERSON, "_open_client")
    single = _key_flag(cohort.single_attorney_cases(case_events, rules.appearance_purposes), FILE, "_single")
    flagged = _key_flag(cohort.people_flagged_by(cases, outcomes), PERSON, "_flagged")
    annotated = (
        rows.join(outcomes, FILE, "left")
        .join(single, FILE, "left")
        .join(open_people, PERSON, "left")
        .join(flagged, PERSON, "left")
    )
    return annotated.select(
        *rows.columns,
        parse_date("cas_closed_date").alias("_close"),
        F.coalesce(F.col("_open_client"), F.lit(False)).alias("_open_client"),
        F.coalesce(F.col("_transferred"), F.lit(False)).alias("_transferred"),
        F.col("_single").isNull().alias("_multi_attorney"),
        F.coalesce(F.col("_flagged"), F.lit(False)).alias("_flagged"),
        "only_acd",
        "case_dismissed",
    )


def window_contains(close: Column, as_of: dt.date, months: int) -> Column:
    """as_of - months < close <= as_of; a NULL close date is outside."""
    return F.coalesce(
        (close > months_before(as_of, months)) & (close <= as_date_literal(as_of)), F.lit(False)
    )


def passes_rules() -> Column:
    """Closed and not excluded by any rule (window not tested)."""
    return (
        (F.col("cas_case_status") == "C")
        & ~F.col("_open_client")
        & ~F.col("_transferred")
        & ~F.col("_multi_attorney")
        & ~F.col("_flagged")
    )


def exclusion_reason(as_of: dt.date, months: int) -> Column:
    """The first rule that excludes the row, or 'eligible'."""
    status = F.col("cas_case_status")
    return (
        F.when(status.isNull() | (status != "C"), F.lit(REASONS[0]))
        .when(~window_contains(F.col("_close"), as_of, months), F.lit(REASONS[1]))
        .when(F.col("_open_client"), F.lit(REASONS[2]))
        .when(F.col("_transferred"), F.lit(REASONS[3]))
        .when(F.col("_multi_attorney"), F.lit(REASONS[4]))
        .when(F.col("_flagged"), F.lit(REASONS[5]))
        .otherwise(F.lit(ELIGIBLE))
    )


def eligible_any_window(annotated: DataFrame) -> DataFrame:
    """Eligible-case rows for an unbounded window: closed, dated, passing every rule.

    Restricting these rows to a window gives exactly that window's eligible cases,
    so a report over many windows projects and deduplicates them once.
    """
    survivors = annotated.filter(passes_rules() & F.col("_close").isNotNull())
    return cohort.project_eligible(survivors).distinct()
