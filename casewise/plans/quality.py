"""Data-quality jobs over an export folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casewise.operators import exports, quality
from casewise.session import store_table
from casewise.sources.tables import EXPORT_TABLES, Tables

JUNK_FLAG_COLUMNS: tuple[str, ...] = ("cas_orig_tc_atd", "cas_tc_atd", "cas_sci")


def find_export_defects(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.find_export_defects(Tables(spark, source_dir).export_lines)


def parse_export_lines(spark: SparkSession, source_dir: str, quarantine_table: str = "export_quarantine") -> DataFrame:
    """Valid name records of the raw export; malformed records go to ``quarantine_table``."""
    valid, bad = exports.parse_export_lines(Tables(spark, source_dir).export_lines)
    store_table(bad, quarantine_table)
    return valid


def blank_junk_fields(spark: SparkSession, source_dir: str, columns: Sequence[str] = JUNK_FLAG_COLUMNS) -> DataFrame:
    raw = Tables(spark, source_dir).raw("case_files")
    return quality.blank_junk_fields(raw, columns, keep=("cas_file_number", *columns, "cas_case_status"))


def case_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.case_key_violations(Tables(spark, source_dir).raw("case_files"))


def _raw_exports(spark: SparkSession, source_dir: str, tables: Sequence[str] = EXPORT_TABLES) -> dict[str, DataFrame]:
    t = Tables(spark, source_dir)
    return {name: t.raw(name) for name in tables}


def export_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.export_quality_profile(_raw_exports(spark, source_dir))


def date_parse_audit(spark: SparkSession, source_dir: str, quarantine_table: str = "invalid_dates") -> DataFrame:
    """Counts of date formats per column; rows with an invalid date go to ``quarantine_table``."""
    raw = _raw_exports(spark, source_dir, tuple(quality.DATE_COLUMNS))
    store_table(quality.invalid_dates(raw), quarantine_table)
    return quality.date_parse_audit(quality.date_values(raw))


def orphan_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_records(_raw_exports(spark, source_dir))


def unmatched_trials(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return quality.unmatched_trials(t.raw("trial_list"), t.case_files)
