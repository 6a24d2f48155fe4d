"""Cohort reports against their reference SQL, and the laws of the multi-window reports."""

from __future__ import annotations

import datetime as dt

import pytest

from casewise.plans import  reports, survey


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_funnel_never_grows_and_ends_at_the_cohort(spark, request, folder):
    source = request.getfixturevalue(folder)
    rows = {(r.months, r.step_no): r["count"] for r in reports.eligibility_funnel(spark, source).collect()}
    for m in (6, 36):
        counts = [rows[(m, k)] for k in range(1, 9)]
        assert counts == sorted(counts, reverse=True)
        assert rows[(m, 10)] <= rows[(m, 8)]
    assert rows[(6, 6)] == survey.eligible_cases(spark, source).count()
    assert rows[(6, 9)] == survey.eligible_people(spark, source).count()
    assert rows[(36, 6)] == survey.eligible_cases(spark, source, months=36).count()


def test_windows_agree_with_the_cohort(spark, small_dir):
    out = {(r.as_of, r.months): (r.cases, r.people) for r in reports.eligibility_by_window(spark, small_dir).collect()}
    assert len(out) == 9
    for as_of in reports.WINDOW_DATES:
        series = [out[(as_of, m)] for m in reports.WINDOW_MONTHS]
        assert series == sorted(series)
    as_of = dt.date(2018, 7, 1)
    assert out[(as_of, 12)] == (
        survey.eligible_cases(spark, small_dir, as_of=as_of, months=12).count(),
        survey.eligible_people(spark, small_dir, as_of=as_of, months=12).count(),
    )


def test_exclusion_reasons_single_out_the_cohort(spark, small_dir):
    reasons = reports.exclusion_reasons(spark, small_dir)
    eligible = {r.cas_file_number for r in reasons.filter("reason = 'eligible'").collect()}
    cohort = {r.cas_file_number for r in survey.eligible_cases(spark, small_dir).collect()}
    assert eligible == cohort


def test_release_dates_clamp_to_month_end(spark):
    from pyspark.sql import functions as F

    from casewise.operators.features import release_date

    df = spark.createDataFrame(
        [("2019-01-31", "1MO"), ("2016-02-29", "1 yr"), ("2019-01-01", " 1-3YRS "), ("2019-01-01", "TIME SERVED"),
         ("2019-01-01", "$250"), ("2019-01-01", "12 days"), (None, "6MOS")],
        "d string, l string",
    )
    out = [r.r for r in df.select(release_date(F.to_date("d"), F.col("l")).cast("string").alias("r")).collect()]
    assert out == ["2019-02-28", "2017-02-28", "2022-01-01", None, None, "2019-01-13", None]
