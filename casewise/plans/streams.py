"""Streaming jobs over an export folder, each table read as a stream of its files."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from casewise.session import checkpoint_dir, output_dir, store_table
from casewise.streaming import current_cohort, ingest


def run_folder(spark: SparkSession, name: str, source_dir: str) -> str:
    """Where a stream over ``source_dir`` keeps its progress, so that the next run resumes it."""
    return output_dir(spark, "streams", f"{name}-{hashlib.sha256(source_dir.encode()).hexdigest()[:16]}")


def streaming_single_attorney(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct attorneys per case, maintained from the streamed case events."""
    checkpoint_dir(spark)
    root = run_folder(spark, "single_attorney", source_dir)
    events = ingest.table_stream(spark, source_dir, "case_events")
    return ingest.run_single_attorney(events, os.path.join(root, "_checkpoint"), os.path.join(root, "result"))


def streaming_export_ingest(spark: SparkSession, source_dir: str, quarantine_table: str = "streamed_quarantine") -> DataFrame:
    """Name records parsed from the streamed export lines; malformed ones go to ``quarantine_table``."""
    root = run_folder(spark, "export_feed", source_dir)
    records, malformed = ingest.run_export_ingest(ingest.table_stream(spark, source_dir, "export_lines"), root, ended=True)
    store_table(malformed, quarantine_table)
    return records


def incremental_eligible_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eligible-case table kept current from streamed cases, dispositions and events."""
    root = run_folder(spark, "current_cohort", source_dir)
    streams = {name: ingest.table_stream(spark, source_dir, name) for name in ("case_files", "dispositions", "case_events")}
    return current_cohort.run_incremental_cohort(streams, root)
