"""Declared schemas of the case-system exports and the load rule.

Every export column is text: identifiers, codes and dates keep leading zeros and odd
widths. Tables are read by name with their documented columns; extra columns are
ignored and a missing one is an error. Typing happens later, once, in the operators.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewise.config import NULL_TOKENS
from casewise.functions.text import null_if_token

EXPORT_COLUMNS: dict[str, tuple[str, ...]] = {
    "case_files": (
        "cas_file_number", "cas_clientid", "cas_aliasid", "cas_case_status",
        "cas_open_date", "cas_closed_date", "cas_entry_date", "cas_case_detail",
        "cas_orig_tc_number", "cas_orig_tc_short", "cas_orig_tc_type", "cas_orig_tc_atd",
        "cas_tc_number", "cas_tc_short", "cas_tc_type", "cas_tc_atd",
        "cas_fc_number", "cas_fc_short", "cas_fc_type", "cas_court", "cas_atty",
        "cas_intake_type", "cas_docket", "cas_indictment", "cas_sci", "cas_fct_number",
        "cas_idv_ct_number", "cas_idv_docket", "cas_case_type",
    ),
    "name_records": (
        "nam_nameid", "nam_alias_link", "nam_nysid", "nam_last_name", "nam_middle_name",
        "nam_first_name", "nam_dob", "nam_interpreter", "nam_country_born", "nam_race",
        "nam_gender", "nam_ethnicity", "nam_citizenship", "nam_green_card", "nam_imm_stat",
        "nam_imm_date_gc", "nam_imm_eff_dt_stat", "nam_imm_entry_date", "nam_imm_entry_stat",
    ),
    "dispositions": (
        "dsp_file_number", "dsp_top_chg", "dsp_ini_chg_short", "dsp_ini_chg_number",
        "dsp_ini_chg_type", "dsp_ini_chg_atd", "dsp_date", "dsp_action",
        "dsp_final_chg_number", "dsp_final_chg_short", "dsp_final_chg_type",
        "dsp_final_chg_atd", "dsp_notes",
    ),
    "sentences": (
        "snt_file_number", "snt_topchg", "snt_chg_number", "snt_chg_descr", "snt_chg_type",
        "snt_date", "snt_type", "snt_length", "snt_condition", "snt_notes",
    ),
    "case_events": ("evt_file_number", "evt_purpose", "evt_attorney", "evt_event_date"),
    "case_results": ("res_file_number", "res_code", "res_date"),
    "addresses": (
        "adr_nameid", "adr_file_number", "adr_type", "adr_date", "adr_street1", "adr_street2",
        "adr_city", "adr_state", "adr_zipcode", "adr_ph_number",
    ),
    "trial_list": ("indictment", "docket"),
}

# The eight exports of the case system, in load order.
EXPORT_TABLES: tuple[str, ...] = tuple(EXPORT_COLUMNS)

# Tables that are not raw text exports: their own declared types.
TYPED_SCHEMAS: dict[str, T.StructType] = {
    "facilities": T.StructType([
        T.StructField("facility_id", T.LongType()),
        T.StructField("facility_name", T.StringType()),
        T.StructField("facility_kind", T.StringType()),
        T.StructField("active", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zipcode", T.StringType()),
    ]),
    "survey_responses": T.StructType(
        [
            T.StructField("response_id", T.LongType()),
            T.StructField("person_id", T.StringType()),
            T.StructField("wave", T.IntegerType()),
            T.StructField("mailed_date", T.StringType()),
            T.StructField("returned_date", T.StringType()),
            T.StructField("follow_up", T.BooleanType()),
            T.StructField("responded", T.IntegerType()),
            T.StructField("response_mode", T.StringType()),
        ]
        + [T.StructField(f"q{i}", T.IntegerType()) for i in range(1, 9)]
        + [T.StructField("comment", T.StringType())]
    ),
    "export_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.BinaryType()),
    ]),
}


def text_schema(table: str) -> T.StructType:
    """All-text schema of an export."""
    return T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS[table]])


def declared_schema(table: str) -> T.StructType:
    return text_schema(table) if table in EXPORT_COLUMNS else TYPED_SCHEMAS[table]


def table_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


class MissingColumnsError(ValueError):
    """An export lacks a documented column."""


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns by name, in any case, cast to their declared types; fail if any is missing."""
    present = {name.lower() for name in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A table exactly as exported (declared columns, no load rule)."""
    df = spark.read.parquet(table_path(source_dir, table))
    return conform(df, declared_schema(table), table)


def apply_load_rule(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Every text cell that is an "unknown" token becomes NULL; nothing else changes."""
    return df.select(
        *[
            (null_if_token(F.col(f.name), tokens) if isinstance(f.dataType, T.StringType) else F.col(f.name)).alias(f.name)
            for f in df.schema.fields
        ]
    )


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A table with its declared columns and the load rule applied."""
    df = read_raw(spark, source_dir, table)
    return apply_load_rule(df) if table in EXPORT_COLUMNS else df


class Tables:
    """Lazy access to the loaded tables of one export folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        return read_table(self.spark, self.source_dir, table)

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, table)

    def where_in(self, table: str, column: str, values: tuple[str, ...]) -> DataFrame:
        """The loaded table restricted to rows whose ``column`` is one of ``values``.

        The test runs on the raw column, before the load rule, so it reaches the Parquet
        scan as a pushed filter; it means the same as testing the loaded column because
        no value is an unknown token.
        """
        if any(v in NULL_TOKENS for v in values):
            raise ValueError("values must not be unknown-value tokens")
        raw = read_raw(self.spark, self.source_dir, table).filter(F.col(column).isin(*values))
        return apply_load_rule(raw) if table in EXPORT_COLUMNS else raw
