"""Histories of persons as jobs over an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewise.operators import history
from casewise.sources.tables import Tables


def person_case_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return history.person_case_timeline(t.case_files, t.case_events, t.dispositions, t.sentences)


def address_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return history.address_change_history(t.addresses, t.name_records)
