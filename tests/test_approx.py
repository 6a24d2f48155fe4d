"""Approximate summaries stay within their stated bounds of the exact answers."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest

from casewise.functions.dates import parse_date
from casewise.plans import reports, survey
from casewise.sources.tables import Tables


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_quantiles_within_rank_error(spark, request, folder):
    source = request.getfixturevalue(folder)
    t = Tables(spark, source)
    rows = (
        t.case_files.distinct().filter("cas_case_status = 'C'")
        .select("cas_case_detail", parse_date("cas_open_date").alias("o"), parse_date("cas_closed_date").alias("c"))
        .collect()
    )
    values = collections.defaultdict(list)
    for r in rows:
        if r.o is not None and r.c is not None:
            values[r.cas_case_detail].append((r.c - r.o).days)
    out = reports.approx_case_duration_quantiles(spark, source).collect()
    assert {r.case_type for r in out} == set(values)
    for r in out:
        v = sorted(values[r.case_type])
        n = len(v)
        assert r.n == n
        for p, got in zip((0.25, 0.5, 0.75, 0.9, 0.99), (r.p25, r.p50, r.p75, r.p90, r.p99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks, (r.case_type, p, got)
            # When no whole rank lies within 0.01 n of p n (small groups), the nearest ranks are accepted.
            slack = 0.01 * n if math.floor(p * n + 0.01 * n) >= math.ceil(p * n - 0.01 * n) else 1.0
            assert any(abs(k - p * n) <= slack + 1e-9 for k in ranks), (r.case_type, p, ranks, n)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_distinct_people_within_bounds(spark, request, folder):
    source = request.getfixturevalue(folder)
    t = Tables(spark, source)
    people, cases = collections.defaultdict(set), collections.defaultdict(set)
    for r in t.case_files.filter("cas_case_status = 'C'").select(
        "cas_case_detail", parse_date("cas_closed_date").alias("c"), "cas_file_number", "cas_aliasid"
    ).collect():
        if r.c is None:
            continue
        key = (r.cas_case_detail, r.c.year)
        cases[key].add(r.cas_file_number)
        if r.cas_aliasid is not None:
            people[key].add(r.cas_aliasid)
    for r in reports.approx_distinct_people(spark, source).collect():
        key = (r.case_type, r.close_year)
        assert r.cases == len(cases[key])
        exact = len(people[key])
        assert r.people == exact if exact < 100 else abs(r.people - exact) <= 0.05 * exact


def test_top_attorneys_within_bounds(spark, medium_dir):
    events = Tables(spark, medium_dir).case_events
    n = events.count()
    counts = collections.Counter(r.evt_attorney for r in events.select("evt_attorney").collect() if r.evt_attorney)
    out = reports.approx_top_event_attorneys(spark, medium_dir).collect()
    assert len(out) <= 20
    listed = {r.attorney: r.estimate for r in out}
    for a, c in counts.items():
        if c > 0.02 * n:
            assert a in listed
    for a, est in listed.items():
        assert abs(est - counts[a]) <= 0.005 * n
    assert [r.rank for r in out] == list(range(1, len(out) + 1))


def test_snapshots_agree_with_the_cohort(spark, small_dir):
    out = {r.as_of: r for r in reports.rolling_eligibility_snapshots(spark, small_dir).collect()}
    assert len(out) == 12
    first, second = dt.date(2018, 7, 31), dt.date(2018, 8, 31)
    a = {r.cas_file_number for r in survey.eligible_cases(spark, small_dir, as_of=first).collect()}
    b = {r.cas_file_number for r in survey.eligible_cases(spark, small_dir, as_of=second).collect()}
    assert out[first].entered is None and out[first].left is None
    assert (out[second].entered, out[second].left) == (len(b - a), len(a - b))
    assert out[second].cases == survey.eligible_cases(spark, small_dir, as_of=second).count()
    assert out[second].people == survey.eligible_people(spark, small_dir, as_of=second).count()


def test_snapshots_select_cases_once_and_only_those_of_a_window(spark, small_dir, monkeypatch):
    stored = []
    monkeypatch.setattr(reports, "reliable_checkpoint", lambda df: stored.append(df) or df)
    reports.rolling_eligibility_snapshots(spark, small_dir)
    (eligible,) = stored
    plan = eligible._jdf.queryExecution().optimizedPlan().toString().splitlines()
    # The earliest window begins after this day; the test on it comes right at the case table, below all joins.
    tested = [n for n, line in enumerate(plan) if "> 2018-01-31" in line]
    assert len(tested) == 1 and "Relation [cas_file_number" in plan[tested[0] + 1]


def test_snapshots_before_any_case_closed_are_zero(spark, small_dir):
    out = reports.rolling_eligibility_snapshots(spark, small_dir, dt.date(1950, 1, 31), dt.date(1950, 2, 28))
    assert [tuple(r)[1:] for r in out.orderBy("as_of").collect()] == [(0, 0, None, None), (0, 0, 0, 0)]
