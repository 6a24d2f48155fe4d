"""The survey jobs over an export folder: cohort, people, frame, cleaned frame, sample.

Each job takes a session and the folder holding the exports, and returns a lazy
DataFrame (steps that must store a table or write a file do so before returning).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.config import (
    DEFAULT_RULES,
    EXPORT_AS_OF,
    INVESTIGATOR_PURPOSE,
    SOCIAL_WORK_CODE,
    SURVEY_RULES,
    EligibilityRules,
)
from casewise.operators import cleaning, cohort, frame, people, sampling
from casewise.session import output_dir, reliable_checkpoint, store_table
from casewise.sources.tables import Tables

DEFAULT_SEED = 20190701


def rules_for(as_of: dt.date = EXPORT_AS_OF, months: int = 6) -> EligibilityRules:
    return DEFAULT_RULES.with_window(as_of, months)


def cohort_cases(t: Tables, rules: EligibilityRules = DEFAULT_RULES) -> DataFrame:
    # The cohort reads events only at appearances; restricting them at the scan lets
    # the purpose test reach Parquet.
    appearances = t.where_in("case_events", "evt_purpose", rules.appearance_purposes)
    return cohort.eligible_cases(t.case_files, t.dispositions, appearances, rules)


def cohort_people(t: Tables, rules: EligibilityRules = DEFAULT_RULES, cases: DataFrame | None = None) -> DataFrame:
    cases = cohort_cases(t, rules) if cases is None else cases
    return people.eligible_people(t.name_records, cases, rules)


def cohort_frame(
    t: Tables, rules: EligibilityRules = DEFAULT_RULES, cases: DataFrame | None = None, persons: DataFrame | None = None
) -> DataFrame:
    """The sampling frame. The cohort is read four times by the frame (persons, names,
    cases, sentences), so it is written once to the checkpoint folder rather than
    recomputed from the full case history each time; it is a small slice of the cases."""
    cases = reliable_checkpoint(cohort_cases(t, rules)) if cases is None else cases
    persons = reliable_checkpoint(cohort_people(t, rules, cases)) if persons is None else persons
    # The frame reads only social-work results and investigator events.
    results = t.where_in("case_results", "res_code", (SOCIAL_WORK_CODE,))
    investigators = t.where_in("case_events", "evt_purpose", (INVESTIGATOR_PURPOSE,))
    return frame.sampling_frame(persons, cases, t.name_records, results, investigators, t.sentences)


def cohort_clean_frame(t: Tables, rules: EligibilityRules = DEFAULT_RULES, raw_frame: DataFrame | None = None) -> DataFrame:
    raw_frame = cohort_frame(t, rules) if raw_frame is None else raw_frame
    return cleaning.clean_frame(raw_frame, t.trial_list)


def eligible_cases(
    spark: SparkSession, source_dir: str, as_of: dt.date = EXPORT_AS_OF, months: int = 6, table: str = "survey_cases"
) -> DataFrame:
    """Eligible cases, stored as catalog table ``survey_cases``."""
    return store_table(cohort_cases(Tables(spark, source_dir), rules_for(as_of, months)), table)


def eligible_people(
    spark: SparkSession, source_dir: str, as_of: dt.date = EXPORT_AS_OF, months: int = 6, table: str = "survey_people"
) -> DataFrame:
    """Eligible people, stored as catalog table ``survey_people``."""
    return store_table(cohort_people(Tables(spark, source_dir), rules_for(as_of, months)), table)


def sampling_frame(spark: SparkSession, source_dir: str, as_of: dt.date = EXPORT_AS_OF, months: int = 6) -> DataFrame:
    return cohort_frame(Tables(spark, source_dir), rules_for(as_of, months))


def clean_frame(spark: SparkSession, source_dir: str, as_of: dt.date = EXPORT_AS_OF, months: int = 6) -> DataFrame:
    return cohort_clean_frame(Tables(spark, source_dir), rules_for(as_of, months))


def spanish_only() -> F.Column:
    return F.col("language") == "SPANISH"


def sample_path(spark: SparkSession, seed: int) -> str:
    return output_dir(spark, "samples", f"survey_sample_seed{seed}")


def write_csv(df: DataFrame, path: str) -> None:
    """A header CSV with no index column; the frame must be flat (no arrays)."""
    df.coalesce(1).write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def draw_from(clean: DataFrame, seed: int, n: int, boost: int) -> DataFrame:
    parts = sampling.draw_with_boost(clean, spanish_only(), n, boost, seed)
    return sampling.append_and_dedupe(parts)


def draw_sample(
    spark: SparkSession,
    source_dir: str,
    seed: int = DEFAULT_SEED,
    n: int = 100,
    boost: int = 10,
    as_of: dt.date = EXPORT_AS_OF,
    months: int = 36,
    path: str | None = None,
) -> DataFrame:
    """100 cleaned-frame rows plus 10 Spanish-only rows, deduplicated, written as CSV."""
    t = Tables(spark, source_dir)
    sample = draw_from(cohort_clean_frame(t, rules_for(as_of, months)), seed, n, boost)
    write_csv(sample, path or sample_path(spark, seed))
    return sample


def survey_sample_job(
    spark: SparkSession,
    source_dir: str,
    seed: int = DEFAULT_SEED,
    n: int = 100,
    boost: int = 10,
    as_of: dt.date = EXPORT_AS_OF,
    months: int = 36,
    path: str | None = None,
) -> DataFrame:
    """Exports to exported sample: load, select, collapse, frame, clean, draw, write.

    Every stage stores its table (replacing the old one), so a rerun with the same
    arguments rebuilds the same tables and file. All checks run before the CSV is
    written, so a failing stage leaves no sample file behind.
    """
    from casewise.sources.loading import load_exports

    load_exports(spark, source_dir)
    loaded = StoredTables(spark)
    rules = rules_for(as_of, months)
    cases = store_table(cohort_cases(loaded, rules), "survey_cases")
    persons = store_table(people.eligible_people(loaded.name_records, cases, rules), "survey_people")
    raw_frame = frame.sampling_frame(persons, cases, loaded.name_records, loaded.case_results, loaded.case_events, loaded.sentences)
    clean = reliable_checkpoint(cleaning.clean_frame(raw_frame, loaded.trial_list))
    sample = draw_from(clean, seed, n, boost)
    write_csv(sample, path or sample_path(spark, seed))
    return sample


class StoredTables:
    """The loaded exports as catalog tables (written by the load job)."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        return self.spark.table(table)

    def where_in(self, table: str, column: str, values: tuple[str, ...]) -> DataFrame:
        """The stored table restricted to rows whose ``column`` is one of ``values``."""
        return self.spark.table(table).filter(F.col(column).isin(*values))


FRAME_TABLES: tuple[str, ...] = (
    "case_files", "name_records", "dispositions", "sentences", "case_events", "case_results", "trial_list",
)


def frame_from_csv_exports(
    spark: SparkSession,
    directory: str,
    seed: int = DEFAULT_SEED,
    n: int = 100,
    boost: int = 10,
    as_of: dt.date = EXPORT_AS_OF,
    months: int = 36,
    path: str | None = None,
) -> DataFrame:
    """The cleaned frame from a directory of CSV exports; a sample of it is written as CSV.

    Loads ``<table>.csv`` for every table the frame needs and stores it. A missing file or
    column fails. A frame too small for the sample is logged, and no sample is written.
    """
    from casewise.sources.loading import load_directory

    load_directory(spark, directory, FRAME_TABLES)
    clean = reliable_checkpoint(cohort_clean_frame(StoredTables(spark), rules_for(as_of, months)))
    try:
        sample = draw_from(clean, seed, n, boost)
    except sampling.SampleTooSmallError as short:
        logging.getLogger(__name__).warning("no sample written: %s", short)
    else:
        write_csv(sample, path or sample_path(spark, seed))
    return clean
