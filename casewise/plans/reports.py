"""Cohort reports as jobs over an export folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.config import EXPORT_AS_OF
from casewise.functions.dates import as_date_literal, months_before
from casewise.operators import approx, reports, rules
from casewise.plans.survey import cohort_cases, rules_for
from casewise.session import reliable_checkpoint
from casewise.sources.tables import Tables

WINDOW_DATES: tuple[dt.date, ...] = (dt.date(2017, 7, 1), dt.date(2018, 7, 1), dt.date(2019, 7, 1))
WINDOW_MONTHS: tuple[int, ...] = (6, 12, 36)


def annotated_cases(t: Tables, as_of: dt.date = EXPORT_AS_OF) -> DataFrame:
    return rules.annotate_rules(t.case_files, t.dispositions, t.case_events, rules_for(as_of))


def eligibility_funnel(
    spark: SparkSession, source_dir: str, as_of: dt.date = EXPORT_AS_OF, windows: Sequence[int] = (6, 36)
) -> DataFrame:
    """Cases surviving each rule in turn, then persons, for a short and a long window."""
    t = Tables(spark, source_dir)
    annotated = annotated_cases(t, as_of)
    eligible = rules.eligible_any_window(annotated)
    return reports.eligibility_funnel(annotated, eligible, t.name_records, as_of, windows, rules_for(as_of))


def exclusion_reasons(spark: SparkSession, source_dir: str, as_of: dt.date = EXPORT_AS_OF, months: int = 6) -> DataFrame:
    """Why each case record is, or is not, in the cohort."""
    return reports.exclusion_reasons(annotated_cases(Tables(spark, source_dir), as_of), as_of, months)


def eligibility_by_window(
    spark: SparkSession,
    source_dir: str,
    dates: Sequence[dt.date] = WINDOW_DATES,
    windows: Sequence[int] = WINDOW_MONTHS,
) -> DataFrame:
    """Eligible cases and people for each reference date and window length."""
    t = Tables(spark, source_dir)
    annotated = annotated_cases(t)
    eligible = rules.eligible_any_window(annotated)
    return reports.eligibility_by_window(eligible, t.name_records, dates, windows)


def monthly_closures(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_closures(Tables(spark, source_dir).case_files)


def person_case_history(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.person_case_history(t.case_files, t.dispositions)


def attorney_caseload(spark: SparkSession, source_dir: str, as_of: dt.date = EXPORT_AS_OF, months: int = 6) -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.attorney_caseload(t.case_files, cohort_cases(t, rules_for(as_of, months)))


def sentence_outcomes_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.sentence_outcomes_by_type(t.case_files, t.sentences)


def disposition_outcome_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.disposition_outcome_mix(t.case_files, t.dispositions)


def approx_case_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_case_duration_quantiles(Tables(spark, source_dir).case_files)


def approx_distinct_people(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_people(Tables(spark, source_dir).case_files)


def approx_top_event_attorneys(spark: SparkSession, source_dir: str, top: int = 20) -> DataFrame:
    return approx.approx_top_event_attorneys(Tables(spark, source_dir).case_events, top)


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last day of every month from ``first``'s month to ``last``'s."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out


def rolling_eligibility_snapshots(
    spark: SparkSession,
    source_dir: str,
    first: dt.date = dt.date(2018, 7, 31),
    last: dt.date = dt.date(2019, 6, 30),
    months: int = 6,
) -> DataFrame:
    """Eligible cases and people at each month end, with cases entering and leaving the pool."""
    t = Tables(spark, source_dir)
    dates = month_ends(first, last)
    eligible = rules.eligible_any_window(annotated_cases(t))
    # Cases closed outside every window count at no date; dropping them here keeps them out of the joins.
    close = F.col("case_close_date")
    eligible = eligible.filter((close > months_before(dates[0], months)) & (close <= as_date_literal(dates[-1])))
    # Three counts read them, so they are written once rather than selected again for each.
    eligible = reliable_checkpoint(eligible.select(rules.FILE, rules.PERSON, "case_close_date"))
    return reports.rolling_snapshots(eligible, t.name_records, dates, months)


def attorney_outcome_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcomes of closed cases per attorney, the intake desk marked."""
    t = Tables(spark, source_dir)
    return reports.attorney_outcome_mix(t.case_files, t.dispositions, t.trial_list)
