"""Streaming jobs equal their batch counterparts, including after a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F
from casewise.operators import cohort, exports
from casewise.plans import streams as jobs
from casewise.sources.batches import BatchTable
from casewise.sources.tables import Tables, apply_load_rule
from casewise.streaming import current_cohort


def landing_folder(source_dir: str, table: str, parts: int, spark):
    """A folder where the table arrives as ``parts`` files (made up by splitting the table)."""
    folder = tempfile.mkdtemp(prefix="landing-")
    df = spark.read.parquet(os.path.join(source_dir, f"{table}.parquet"))
    staged = tempfile.mkdtemp(prefix="staged-")
    df.repartition(parts).write.mode("overwrite").parquet(os.path.join(staged, "x"))
    files = sorted(p for p in os.listdir(os.path.join(staged, "x")) if p.endswith(".parquet"))
    for i, f in enumerate(files):
        shutil.copy(os.path.join(staged, "x", f), os.path.join(folder, f"{table}-{i:03d}.parquet"))
    return folder, df.schema


def test_export_ingest_job_takes_in_lines_that_arrive_later(spark, small_dir, tmp_path):
    lines = Tables(spark, small_dir).export_lines
    middle = lines.approxQuantile("line_id", [0.5], 0.0)[0]
    for part in (lines.filter(lines.line_id <= middle), lines.filter(lines.line_id > middle)):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "export_lines.parquet"))
        found = jobs.streaming_export_ingest(spark, str(tmp_path), "later_quarantine")
        so_far = spark.read.parquet(str(tmp_path / "export_lines.parquet"))
        valid, malformed = exports.parse_export_lines(so_far)
        assert sorted(found.collect()) == sorted(valid.collect())
        assert sorted(spark.table("later_quarantine").collect()) == sorted(malformed.collect())


def test_late_rows_judge_only_their_own_persons(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    state = current_cohort.CurrentCohort(spark, str(tmp_path), n_buckets=8)
    tables = {name: t.raw(name) for name in ("case_events", "dispositions", "case_files")}
    for name, rows in tables.items():
        state.add(name, rows)
    before = {r.cas_aliasid for r in state.eligible.read().collect() if r.cas_aliasid}
    chosen = sorted(before)[:3]
    files = {r.cas_aliasid: r.cas_file_number for r in state.eligible.read().collect()}

    # Made up for the test: an open case, a mental-health outcome and a second attorney that arrive late.
    open_case = tables["case_files"].where(f"cas_file_number = '{files[chosen[0]]}'").limit(1)
    open_case = open_case.withColumns({"cas_case_status": F.lit("O"), "cas_file_number": F.lit("999999991")})
    late = [
        ("case_files", open_case),
        ("dispositions", tables["dispositions"].limit(1).withColumns({"dsp_file_number": F.lit(files[chosen[1]]), "dsp_action": F.lit("730")})),
        ("case_events", tables["case_events"].where("evt_purpose = 'ARR'").limit(1).withColumns({"evt_file_number": F.lit(files[chosen[2]]), "evt_attorney": F.lit("LATE")})),
    ]
    for (name, rows), person in zip(late, chosen):
        assert {r[0] for r in state.add(name, rows).collect()} == {f"person {person}"}
        assert state.add(name, rows).count() == 1
        tables[name] = tables[name].unionByName(rows)
    want = cohort.eligible_cases(*(apply_load_rule(tables[n]) for n in ("case_files", "dispositions", "case_events")))
    order = lambda rows: sorted(map(str, rows))
    assert order(state.eligible.read().drop("_owner").collect()) == order(want.collect())
    assert files[chosen[0]] not in {r.cas_file_number for r in want.collect()}


def in_many_files(spark, source_dir, folder, *tables):
    for table in tables:
        spark.read.parquet(f"{source_dir}/{table}.parquet").repartition(6).write.parquet(f"{folder}/{table}.parquet")
