"""The survey cohort, people and frames on small tables with known verdicts, made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casewise.operators import cleaning, cohort, frame, people
from casewise.plans import survey
from casewise.sources.tables import declared_schema


def table(spark, name, rows):
    schema = declared_schema(name)
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def case(number, person, **changes):
    return {
        "cas_file_number": number, "cas_aliasid": person, "cas_case_status": "C", "cas_open_date": "20190101",
        "cas_closed_date": "20190601", "cas_docket": "2019NY000001", **changes,
    }


#: File number: (case rows, attorneys at its appearances, disposition actions, whether it is eligible).
CASES = {
    "plain": ([case("plain", "p1")], ["A"], ["PLEA"], True),
    "repeated row": ([case("repeated row", "p2")] * 2, ["A", "A"], [], True),
    "closed on the last day": ([case("closed on the last day", "p3", cas_closed_date="7/1/2019")], ["A"], [], True),
    "closed on the first day": ([case("closed on the first day", "p4", cas_closed_date="2019-01-01")], ["A"], [], False),
    "closed later": ([case("closed later", "p5", cas_closed_date="20190702")], ["A"], [], False),
    "impossible date": ([case("impossible date", "p6", cas_closed_date="20190231")], ["A"], [], False),
    "open": ([case("open", "p7", cas_case_status="O")], ["A"], [], False),
    "client has an open case": ([case("client has an open case", "p8"), case("x", "p8", cas_case_status="I")], ["A"], [], False),
    "unknown status elsewhere": ([case("unknown status elsewhere", "p9"), case("y", "p9", cas_case_status=None)], ["A"], [], True),
    "transferred": ([case("transferred", "p10")], ["A"], ["PLEA", "RELC"], False),
    "code in lower case": ([case("code in lower case", "p11")], ["A"], ["relc"], True),
    "two attorneys": ([case("two attorneys", "p12")], ["A", "B"], [], False),
    "no attorney": ([case("no attorney", "p13")], [None], [], False),
    "one attorney and a gap": ([case("one attorney and a gap", "p14")], ["A", None], [], True),
    "mental health": ([case("mental health", "p15")], ["A"], ["730"], False),
    "no person": ([case("no person", None)], ["A"], [], True),
}


@pytest.fixture(scope="module")
def eligible(spark):
    cases = table(spark, "case_files", [row for rows, *_ in CASES.values() for row in rows])
    events = [{"evt_file_number": n, "evt_purpose": "ARR", "evt_attorney": a} for n, (_, found, *_) in CASES.items() for a in found]
    events.append({"evt_file_number": "plain", "evt_purpose": "ADJN", "evt_attorney": "Z"})
    outcomes = [{"dsp_file_number": n, "dsp_action": a} for n, (_, _, actions, _) in CASES.items() for a in actions]
    return cohort.eligible_cases(cases, table(spark, "dispositions", outcomes), table(spark, "case_events", events)).persist()


def test_each_rule_decides_its_case(eligible):
    found = [r.cas_file_number for r in eligible.collect()]
    assert sorted(found) == sorted(n for n, (*_, wanted) in CASES.items() if wanted)


def name_record(person, **changes):
    return {"nam_nameid": person, "nam_alias_link": person, "nam_dob": "19900101", "nam_first_name": "Ann", "nam_last_name": "Lee", **changes}


def test_people_are_adults_who_need_no_other_interpreter(spark, eligible):
    names = [
        name_record("p1", nam_race="W"), name_record("p1", nam_race="B", nam_dob="19910203", nam_citizenship="N"),
        name_record("p2", nam_dob="20010701"), name_record("p3", nam_dob="20010630", nam_interpreter="SPANISH"),
        name_record("p9", nam_interpreter="FRENCH"), name_record("p11", nam_dob=None), name_record("p5"),
    ]
    found = {r.person_id: r for r in people.eligible_people(table(spark, "name_records", names), eligible).collect()}
    assert set(found) == {"p1", "p3"}
    assert (found["p1"].dob, found["p1"].race, found["p1"].non_citizen) == (dt.date(1991, 2, 3), ["B", "W"], 1)
    assert (found["p3"].language, found["p3"].race) == (["SPANISH"], None)


def test_frame_adds_outcomes_and_repairs_identifiers(spark, eligible):
    names = table(spark, "name_records", [name_record("p1"), name_record("p1", nam_first_name=None), name_record("p3")])
    events = table(spark, "case_events", [{"evt_file_number": "plain", "evt_purpose": "INVR", "evt_event_date": d} for d in ("a", "b")])
    results = table(spark, "case_results", [{"res_file_number": "plain", "res_code": "SW ASSIGNED", "res_date": "c"}])
    sentences = table(spark, "sentences", [{"snt_file_number": "plain", "snt_type": t} for t in ("JAIL", "FINE")])
    persons = people.eligible_people(names, eligible)
    full = frame.sampling_frame(persons, eligible, names, results, events, sentences)
    rows = {(r.case_id, r.inv_assign_date): r for r in full.collect()}
    assert set(rows) == {("plain", "a"), ("plain", "b"), ("closed on the last day", None)}
    plain, other = rows["plain", "a"], rows["closed on the last day", None]
    assert plain.client_names == [" Lee", "Ann Lee"]
    assert (plain.sentenced_to_incarceration, plain.time_served, plain.sw_assigned, plain.sw_assign_date) == (1, 0, 1, "c")
    assert (other.sentenced_to_incarceration, other.sw_assigned, other.investigator_assigned) == (None, None, None)

    trials = table(spark, "trial_list", [{"indictment": "0123N-2017"}, {"docket": "2019NY000001"}, {}])
    misfiled = full.filter("inv_assign_date = 'a'").withColumns({"docket_number": F.lit("123N/17"), "indictment_number": F.lit(None).cast("string")})
    cleaned = {r.case_id: r for r in cleaning.clean_frame(misfiled.unionByName(full.filter("inv_assign_date is null")), trials).collect()}
    assert (cleaned["plain"].indictment_number, cleaned["plain"].docket_number) == ("0123N-2017", None)
    assert (cleaned["plain"].went_to_trial, cleaned["plain"].indicted, cleaned["plain"].age_of_case) == (1, True, 151)
    assert (cleaned["closed on the last day"].went_to_trial, cleaned["closed on the last day"].indicted) == (1, False)


def test_eligible_cases_stored_as_table(spark, small_dir):
    survey.eligible_cases(spark, small_dir)
    assert spark.catalog.tableExists("survey_cases")
    survey.eligible_cases(spark, small_dir)
    assert spark.table("survey_cases").count() == survey.eligible_cases(spark, small_dir).count()
