"""Identity and address jobs over an export folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from casewise.config import EXPORT_AS_OF
from casewise.operators import identity, people
from casewise.plans.survey import cohort_people, rules_for
from casewise.sources.tables import Tables


def person_identity(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return identity.person_identity(t.name_records, t.case_files)


def person_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every person's name records collapsed to one row, with no cohort filter."""
    return people.person_demographics(Tables(spark, source_dir).name_records)


def resolve_alias_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.resolve_alias_chains(Tables(spark, source_dir).name_records)


def candidate_duplicate_people(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.candidate_duplicate_people(Tables(spark, source_dir).name_records)


def latest_address(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return identity.latest_address(t.addresses, t.name_records)


def mailable_people(spark: SparkSession, source_dir: str, as_of: dt.date = EXPORT_AS_OF, months: int = 6) -> DataFrame:
    t = Tables(spark, source_dir)
    latest = identity.latest_address(t.addresses, t.name_records)
    return identity.mailable_people(cohort_people(t, rules_for(as_of, months)), latest, t.facilities)


def standardize_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.standardize_addresses(Tables(spark, source_dir).addresses)
