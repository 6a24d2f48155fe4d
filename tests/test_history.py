"""Timelines, moves and outcomes on small case histories made up for these tests."""

from __future__ import annotations

import datetime as dt

from casewise.operators import history, reports
from casewise.plans import history as plans_history
from casewise.sources.tables import text_schema


def table(spark, name, columns, *rows):
    """Rows of an export that only fill the given columns."""
    schema = text_schema(name)
    filled = [dict(zip(columns.split(), row)) for row in rows]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in filled], schema)


def test_timeline_order_and_repeats(spark):
    cases = table(spark, "case_files", "cas_file_number cas_aliasid", ("1", "P"), ("1", "P"), ("2", "P"), ("2", "Q"), ("3", None))
    events = table(
        spark, "case_events", "evt_file_number evt_purpose evt_attorney evt_event_date",
        ("1", "ARR", "A", "20190102"), ("1", "ARR", "A", "20190102"), ("2", None, "B", None), ("3", "ARR", "A", "20190101"),
    )
    dispositions = table(
        spark, "dispositions", "dsp_file_number dsp_action dsp_date dsp_notes",
        ("1", "PLEA", "1/2/2019", "one"), ("1", "PLEA", "1/2/2019", "two"),
    )
    sentences = table(spark, "sentences", "snt_file_number snt_type snt_date", ("1", "FINE", "2019-01-01"))
    got = history.person_case_timeline(cases, events, dispositions, sentences).orderBy("person_id", "position").collect()
    assert [(r.person_id, r.position, r.kind, r.code) for r in got] == [
        ("P", 1, "sentence", "FINE"), ("P", 2, "event", "ARR"), ("P", 3, "disposition", "PLEA"),
        ("P", 4, "disposition", "PLEA"), ("P", 5, "event", None), ("Q", 1, "event", None),
    ]


def test_rows_that_differ_in_a_column_not_shown_stay_apart(spark):
    cases = table(spark, "case_files", "cas_file_number cas_aliasid", ("1", "P"))
    events = table(
        spark, "case_events", "evt_file_number evt_purpose evt_attorney evt_event_date",
        ("1", "ARR", "A", "20190102"), ("1", "ARR", "A", "1/2/2019"), ("1", "ARR", "A", None), ("1", "ARR", "A", "unknown"), ("1", "ARR", "A", None),
    )
    sentences = table(
        spark, "sentences", "snt_file_number snt_chg_number snt_chg_descr", ("1", "x", None), ("1", None, "x"), ("1", "x", None), ("1", None, None),
    )
    none = table(spark, "dispositions", "dsp_file_number")
    got = history.person_case_timeline(cases, events, none, sentences).orderBy("position").collect()
    assert [(r.position, r.kind, r.entry_date) for r in got] == [
        (1, "event", dt.date(2019, 1, 2)), (2, "event", dt.date(2019, 1, 2)), (3, "event", None), (4, "event", None),
        (5, "sentence", None), (6, "sentence", None), (7, "sentence", None),
    ]


def test_timeline_moves_entries_to_their_case_and_then_to_their_person(spark, small_dir):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = plans_history.person_case_timeline(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    # Two for the entries, and two for the persons of each case.
    assert plan.count("Exchange hashpartitioning") == 4


def test_moves_ignore_spelling_and_count_returns(spark):
    names = table(spark, "name_records", "nam_nameid nam_alias_link", ("9", "P"), ("10", "P"))
    addresses = table(
        spark, "addresses", "adr_nameid adr_file_number adr_date adr_street1 adr_city",
        ("9", "1", "1/1/2019", "5 Court Street", "NY"), ("10", "1", "1/1/2019", "1 Other Road", "NY"),
        ("9", "1", "2/1/2019", " 5  COURT ST", "ny"), ("9", "1", "3/1/2019", "HOMELESS", None),
        ("9", "1", "4/1/2019", "5 court street", "NY"), ("9", "1", None, "7 Elm Avenue", "NY"), ("9", "1", "5/1/2019", None, "NY"),
    )
    got = history.address_change_history(addresses, names).orderBy("move_number").collect()
    assert [(r.move_number, r.since, r.street1, r.addresses_so_far) for r in got] == [
        (0, dt.date(2019, 1, 1), "5 COURT ST", 1), (1, dt.date(2019, 3, 1), "HOMELESS", 2), (2, dt.date(2019, 4, 1), "5 COURT ST", 2),
    ]


def test_outcome_mix_takes_the_first_that_applies(spark):
    cases = table(
        spark, "case_files", "cas_file_number cas_atty cas_case_status cas_docket cas_indictment",
        ("1", "A", "C", "2017NY1", None), ("1", "HXRA", "C", None, None), ("2", "A", "C", None, None), ("2", "A", "C", None, "x"),
        ("3", "A", "C", None, None), ("4", "A", "C", None, None), ("5", "A", "O", None, None), ("6", None, "C", None, None),
    )
    dispositions = table(spark, "dispositions", "dsp_file_number dsp_action", ("1", "PLEA"), ("2", "ACD"), ("3", "PLEA"), ("3", "ACD"))
    trials = table(spark, "trial_list", "indictment docket", (None, "2017NY1"))
    got = reports.attorney_outcome_mix(cases, dispositions, trials).collect()
    assert {(r.attorney, r.outcome, r.intake_desk, r.cases, r.share) for r in got} == {
        ("A", "trial", False, 1, 0.25), ("A", "acd", False, 1, 0.25), ("A", "plea", False, 1, 0.25), ("A", "other", False, 1, 0.25),
        ("HXRA", "plea", True, 1, 1.0),
    }
