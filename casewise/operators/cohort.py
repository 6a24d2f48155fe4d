"""Selection of the eligible cases.

A case is eligible when it closed inside the window and its client has no open
case, no transfer outcome on it, exactly one attorney at its appearances, and no
mental-health outcome ever. Every exclusion rule reads the whole history, so only
the window filter may prune by date.

Each rule is a key set (person or file number) built by one aggregation, applied
with a semi or anti join. One aggregation of the dispositions per file number feeds
the transfer rule, the mental-health rule and the outcome flags. File-number rules
run first and person rules second, so consecutive joins share a partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.config import DEFAULT_RULES, DISMISSAL_PREFIX, EligibilityRules
from casewise.functions.dates import as_date_literal, months_before, parse_date
from casewise.functions.text import flag_when

FILE = "cas_file_number"
PERSON = "cas_aliasid"


def eligible_case_columns() -> tuple[tuple[str, Column], ...]:
    """Output columns of the eligible-case table and where each comes from."""
    return (
        ("cas_file_number", F.col("cas_file_number")),
        ("assigned_attorney", F.col("cas_atty")),
        ("cas_clientid", F.col("cas_clientid")),
        ("cas_aliasid", F.col("cas_aliasid")),
        ("case_open_date", parse_date("cas_open_date")),
        ("case_close_date", parse_date("cas_closed_date")),
        ("case_type", F.col("cas_case_detail")),
        ("top_charge", F.col("cas_tc_number")),
        ("top_charge_desc", F.col("cas_tc_short")),
        ("top_charge_type", F.trim(F.col("cas_tc_type"))),
        ("final_charge", F.col("cas_fc_number")),
        ("final_charge_desc", F.col("cas_fc_short")),
        ("final_charge_type", F.trim(F.col("cas_fc_type"))),
        ("docket_number", F.col("cas_docket")),
        ("indictment_number", F.col("cas_indictment")),
    )


ELIGIBLE_CASE_NAMES: tuple[str, ...] = (
    "cas_file_number", "assigned_attorney", "cas_clientid", "cas_aliasid", "case_open_date",
    "case_close_date", "case_type", "top_charge", "top_charge_desc", "top_charge_type",
    "final_charge", "final_charge_desc", "final_charge_type", "docket_number",
    "indictment_number", "only_acd", "case_dismissed",
)


def close_date() -> Column:
    return parse_date("cas_closed_date")


def in_window(as_of: dt.date, months: int) -> Column:
    """as_of - months < close date <= as_of (calendar months, month end clamps)."""
    close = close_date()
    return (close > months_before(as_of, months)) & (close <= as_date_literal(as_of))


def is_closed() -> Column:
    return F.col("cas_case_status") == "C"


def closed_within(cases: DataFrame, as_of: dt.date, months: int = 6) -> DataFrame:
    """Cases with status C that closed inside the window."""
    return cases.filter(is_closed() & in_window(as_of, months))


def people_with_open_cases(cases: DataFrame) -> DataFrame:
    """Persons with any case whose status is set and is not C (inactive counts as open)."""
    status = F.col("cas_case_status")
    return (
        cases.filter(status.isNotNull() & (status != "C") & F.col(PERSON).isNotNull())
        .select(PERSON)
        .distinct()
    )


def files_with_actions(dispositions: DataFrame, codes: tuple[str, ...]) -> DataFrame:
    """File numbers with any disposition action in ``codes``."""
    return (
        dispositions.filter(F.col("dsp_action").isin(*codes))
        .select(F.col("dsp_file_number").alias(FILE))
        .distinct()
    )


def attorney_counts(case_events: DataFrame, purposes: tuple[str, ...]) -> DataFrame:
    """Distinct non-NULL attorneys per case over its appearance events."""
    return (
        case_events.filter(F.col("evt_purpose").isin(*purposes))
        .groupBy(F.col("evt_file_number").alias(FILE))
        .agg(F.count_distinct("evt_attorney").alias("attorneys"))
    )


def single_attorney_cases(case_events: DataFrame, purposes: tuple[str, ...]) -> DataFrame:
    """File numbers whose appearance events name exactly one distinct attorney."""
    return attorney_counts(case_events, purposes).filter(F.col("attorneys") == 1).select(FILE)


def exclude_open_clients(candidates: DataFrame, cases: DataFrame) -> DataFrame:
    return candidates.join(people_with_open_cases(cases), PERSON, "left_anti")


def file_outcomes(dispositions: DataFrame, rules: EligibilityRules = DEFAULT_RULES) -> DataFrame:
    """One row per file number with dispositions: every per-file outcome the cohort needs.

    ``_transferred`` and ``_mental_health`` drive the exclusion rules; ``only_acd`` and
    ``case_dismissed`` (over non-NULL actions, NULL when none) are output flags. One
    aggregation of the dispositions serves all of them.
    """
    action = F.col("dsp_action")
    has = action.isNotNull()
    return dispositions.groupBy(F.col("dsp_file_number").alias(FILE)).agg(
        F.max(action.isin(*rules.transfer_codes)).alias("_transferred"),
        F.max(action.isin(*rules.mental_health_codes)).alias("_mental_health"),
        F.min(F.when(has, flag_when(action.isin(*rules.acd_codes)))).alias("only_acd"),
        F.min(F.when(has, flag_when(action.startswith(DISMISSAL_PREFIX)))).alias("case_dismissed"),
    )


def people_flagged_by(cases: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Persons with any case whose outcomes carry a mental-health action."""
    flagged_files = outcomes.filter(F.col("_mental_health")).select(FILE)
    return (
        cases.select(FILE, PERSON)
        .filter(F.col(PERSON).isNotNull())
        .join(flagged_files, FILE, "left_semi")
        .select(PERSON)
        .distinct()
    )


def project_eligible(cases: DataFrame) -> DataFrame:
    return cases.select(*[c.alias(n) for n, c in eligible_case_columns()], "only_acd", "case_dismissed")


def surviving_cases(
    cases: DataFrame,
    dispositions: DataFrame,
    case_events: DataFrame,
    rules: EligibilityRules = DEFAULT_RULES,
) -> DataFrame:
    """Case rows that pass every rule, with the per-file outcome flags attached.

    The window filter reaches the case scan; the file-number rules (transfer, single
    attorney) then join on the file number, the person rules (open case, ever
    flagged) on the person.
    """
    single = single_attorney_cases(case_events, rules.appearance_purposes)
    return apply_rules(cases, file_outcomes(dispositions, rules), single, rules)


def apply_rules(cases: DataFrame, outcomes: DataFrame, single_attorney: DataFrame, rules: EligibilityRules = DEFAULT_RULES) -> DataFrame:
    """Surviving cases by ``file_outcomes`` and the file numbers with one attorney.

    Holds for any set of cases that has all cases of its persons.
    """
    candidates = closed_within(cases, rules.as_of, rules.months)
    by_file = (
        candidates.join(outcomes, FILE, "left")
        .filter(~F.coalesce(F.col("_transferred"), F.lit(False)))
        .join(single_attorney, FILE, "left_semi")
    )
    return exclude_open_clients(by_file, cases).join(people_flagged_by(cases, outcomes), PERSON, "left_anti")


def eligible_cases(
    cases: DataFrame,
    dispositions: DataFrame,
    case_events: DataFrame,
    rules: EligibilityRules = DEFAULT_RULES,
) -> DataFrame:
    """Distinct eligible case rows with their outcome flags (17 columns)."""
    return project_eligible(surviving_cases(cases, dispositions, case_events, rules)).distinct()
