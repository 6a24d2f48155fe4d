"""Repeatable draws: sizes, membership, seeds, partitioning, errors and the exported file."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from casewise.plans import survey


def test_draw_sample_laws(spark, medium_dir):
    folder = tempfile.mkdtemp(prefix="sample-")
    a = survey.draw_sample(spark, medium_dir, seed=7, path=os.path.join(folder, "a"))
    rows_a = a.collect()
    assert 100 <= len(rows_a) <= 110
    assert len(set(rows_a)) == len(rows_a)
    clean = survey.clean_frame(spark, medium_dir, months=36)
    assert a.subtract(clean).count() == 0
    b = survey.draw_sample(spark, medium_dir, seed=7, path=os.path.join(folder, "b"))
    assert sorted(rows_a) == sorted(b.collect())
    c = survey.draw_sample(spark, medium_dir, seed=8, path=os.path.join(folder, "c"))
    assert sorted(rows_a) != sorted(c.collect())
    files = glob.glob(os.path.join(folder, "a", "*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as f:
        header = f.readline().strip().split(",")
    assert header == clean.columns
    assert spark.read.option("header", True).csv(os.path.join(folder, "a")).count() == len(rows_a)


def test_whole_run_is_repeatable(spark, medium_dir):
    folder = tempfile.mkdtemp(prefix="run-")
    first = sorted(survey.survey_sample_job(spark, medium_dir, seed=11, path=os.path.join(folder, "s")).collect())
    second = sorted(survey.survey_sample_job(spark, medium_dir, seed=11, path=os.path.join(folder, "s")).collect())
    assert first == second
    assert spark.catalog.tableExists("survey_cases") and spark.catalog.tableExists("survey_people")
    assert spark.read.option("header", True).csv(os.path.join(folder, "s")).count() == len(first)
