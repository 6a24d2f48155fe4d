"""Frame profile and ordered-view jobs over an export folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from casewise.config import EXPORT_AS_OF
from casewise.operators import profile
from casewise.plans.survey import DEFAULT_SEED, cohort_cases, cohort_clean_frame, draw_from, rules_for
from casewise.session import reliable_checkpoint
from casewise.sources.tables import Tables


def _clean(spark: SparkSession, source_dir: str, as_of: dt.date = EXPORT_AS_OF, months: int = 6) -> DataFrame:
    return cohort_clean_frame(Tables(spark, source_dir), rules_for(as_of, months))


def case_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.case_type_counts(_clean(spark, source_dir))


def frame_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.frame_value_counts(_clean(spark, source_dir))


def case_duration_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.case_duration_by_type(_clean(spark, source_dir))


def frame_numeric_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.frame_numeric_summary(_clean(spark, source_dir))


def client_age_histogram(spark: SparkSession, source_dir: str, bins: int = 10) -> DataFrame:
    return profile.client_age_histogram(_clean(spark, source_dir), bins)


def frame_preview(spark: SparkSession, source_dir: str, n: int = 5, offset: int = 0) -> DataFrame:
    return profile.frame_preview(_clean(spark, source_dir), n, offset)


def ordered_case_list(spark: SparkSession, source_dir: str, as_of: dt.date = EXPORT_AS_OF, months: int = 6) -> DataFrame:
    return profile.ordered_case_list(cohort_cases(Tables(spark, source_dir), rules_for(as_of, months)))


def compare_sample(
    spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED, as_of: dt.date = EXPORT_AS_OF, months: int = 36
) -> DataFrame:
    """Shares of gender, citizenship, language and trial in the frame and in the drawn sample."""
    clean = reliable_checkpoint(_clean(spark, source_dir, as_of, months))
    return profile.compare_sample(clean, draw_from(clean, seed, 100, 10))


def eligible_cases_diff(
    spark: SparkSession, source_dir: str, expected_as_of: dt.date = EXPORT_AS_OF,
    actual_as_of: dt.date = dt.date(2019, 6, 1), months: int = 6,
) -> DataFrame:
    """Eligible cases a month apart, compared as multisets."""
    t = Tables(spark, source_dir)
    expected = cohort_cases(t, rules_for(expected_as_of, months))
    actual = cohort_cases(t, rules_for(actual_as_of, months))
    return profile.multiset_diff(expected, actual)
