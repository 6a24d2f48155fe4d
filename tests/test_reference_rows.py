"""Operators on hand-written rows with the values that their rules give."""

from __future__ import annotations

import datetime as dt

import pytest

from casewise.operators import design, features, identity, profile, responses
from casewise.sources.tables import declared_schema

DAY = dt.date


def table(spark, name, *rows):
    schema = declared_schema(name)
    return spark.createDataFrame([tuple(row.get(f) for f in schema.fieldNames()) for row in rows], schema)


def by_key(df, *columns):
    return {r[0]: tuple(r[c] for c in columns) if columns else tuple(r)[1:] for r in df.collect()}


def test_mailing_list(spark):
    drawn = spark.createDataFrame([("9", "c9"), ("10", "c10")], "person_id string, case_id string")
    units = spark.createDataFrame(
        [("9", "c9", "ATT1", "THEFT", "TRESPASS", "F", "SPANISH"), ("10", "c10", None, "ASSAULT", None, "M", "ENGLISH"), ("9", "c8", "OLD", "x", "x", "F", "x")],
        "person_id string, case_id string, assigned_attorney string, top_charge_desc string, final_charge_desc string, gender string, language string",
    )
    names = spark.createDataFrame([("9", "Ana", "Ruiz"), ("11", "No", "One")], "person_id string, first_name string, last_name string")
    address = ["person_id", "adr_street1", "adr_city", "adr_state", "adr_zipcode", "adr_ph_number"]
    latest = spark.createDataFrame([("10", "1 A ST", "NEW YORK", "NY", "10001", "555-0100")], address)
    seen = spark.createDataFrame([("c9", 3)], "case_id string, appearances long")
    custody = spark.createDataFrame([("c10", "local")], "snt_file_number string, custody string")
    found = [tuple(r) for r in design.mailing_list(drawn, units, names, latest, seen, custody).orderBy("survey_id").collect()]
    assert found == [
        (1, "10", "c10", None, None, "1 A ST", "NEW YORK", "NY", "10001", "555-0100", None, "ASSAULT", None, 0, "local", "M", "ENGLISH"),
        (2, "9", "c9", "Ana", "Ruiz", None, None, None, None, None, "ATT1", "THEFT", "TRESPASS", 3, "none", "F", "SPANISH"),
    ]


def test_weighted_estimates(spark):
    """Ten women and two men: the one woman counts ten times, each man once."""
    population = [(f"w{n}", ["F"]) for n in range(10)] + [("m1", ["M", "X"]), ("m2", ["M"]), ("u", None)]
    form = lambda number, person, answer, wave=3, responded=1: {"response_id": number, "person_id": person, "wave": wave, "responded": responded, "q1": answer, "mailed_date": "20180101", "follow_up": False}
    forms = table(
        spark, "survey_responses",
        form(1, "w1", None, responded=0), form(2, "w1", 5), form(3, "w1", 1), form(4, "m1", 2), form(5, "m2", None), form(6, "w2", 1, wave=2), form(7, "stranger", 1),
    )
    found = by_key(responses.weighted_estimates(forms, spark.createDataFrame(population, "person_id string, gender array<string>")))
    assert found["q1"] == (pytest.approx((10 * 5 + 1 * 2) / 11), 2, 11.0)
    assert found["q8"] == (None, 0, 0.0) and len(found) == 8


def test_mailable_people(spark):
    streets = {"1": "12  Oak st", "2": " homeless ", "3": "Undomiciled", "4": "", "5": None, "6": "st mary hospital rd", "7": "5 pine  ave", "8": "6 PINE AVE", "9": "1 ELM ST"}
    latest = spark.createDataFrame(
        [(p, s, None, "NYC", "NY", "10001", DAY(2019, 1, 1)) for p, s in streets.items()],
        "person_id string, adr_street1 string, adr_street2 string, adr_city string, adr_state string, adr_zipcode string, adr_date date",
    )
    people = spark.createDataFrame([(p,) for p in "12345678"], "person_id string")
    places = table(spark, "facilities", {"facility_kind": "SHELTER", "street": "5 Pine Ave "}, {"facility_kind": "DETENTION", "street": "6 Pine Ave"})
    assert set(by_key(identity.mailable_people(people, latest, places))) == {"1", "8"}


def test_appearance_features(spark):
    cases = spark.createDataFrame(
        [("1", DAY(2019, 1, 1), DAY(2019, 1, 1)), ("1", DAY(2019, 1, 1), DAY(2019, 2, 1)), ("2", DAY(2019, 1, 1), DAY(2019, 2, 1)), ("3", None, DAY(2019, 2, 1))],
        "cas_file_number string, case_open_date date, case_close_date date",
    )
    event = lambda file, purpose, day: {"evt_file_number": file, "evt_purpose": purpose, "evt_event_date": day}
    events = table(
        spark, "case_events",
        event("1", "ARR", "20190101"), event("1", "DISP", "1/1/2019"), event("1", "MOTN", "20190105"), event("1", "ARR", "20190230"),
        event("2", "ARR", "20190101"), event("2", "DISP", "20190201"), event("2", "DISP", "20190201"), event("9", "ARR", "20190101"),
    )
    assert by_key(features.appearance_features(cases, events)) == {"1": (1, 1, 1), "2": (2, 0, 0), "3": (0, 0, None)}


def test_case_referrals(spark):
    cases = spark.createDataFrame([("1",), ("1",), ("2",), ("3",)], "cas_file_number string")
    results = table(spark, "case_results", *({"res_file_number": f, "res_code": c} for f, c in [("1", "BAIL SET"), ("1", "BAIL POSTED"), ("1", "SW ASSIGNED"), ("2", "ror"), ("2", "INV REQUESTED"), ("4", "ROR")]))
    events = table(spark, "case_events", {"evt_file_number": "3", "evt_purpose": "INVR"}, {"evt_file_number": "1", "evt_purpose": "ARR"})
    assert by_key(features.case_referrals(cases, results, events)) == {"1": (1, 1, 0, 0, 1, 0), "2": (0, 0, 0, 0, 0, 1), "3": (0, 0, 0, 0, 0, 1)}


def test_fully_closed_cases(spark):
    cases = spark.createDataFrame([(str(n), "kept as it is") for n in range(1, 8)], "cas_file_number string, other string")
    outcome = lambda file, action, day: {"dsp_file_number": file, "dsp_action": action, "dsp_date": day}
    outcomes = table(spark, "dispositions", outcome("1", "ACD", "20190101"), outcome("2", "MACD", "20190102"), outcome("3", "FACD", "no date"), outcome("4", "PLEA", "20190601"))
    sentence = lambda file, kind, day: {"snt_file_number": file, "snt_type": kind, "snt_date": day}
    sentences = table(spark, "sentences", sentence("5", "COND DISC", "2018-07-01"), sentence("6", "COND DISC", "2018-07-02"), sentence("7", "JAIL", "2019-06-01"))
    assert set(by_key(features.fully_closed_cases(cases, outcomes, sentences, DAY(2019, 7, 1)))) == {"1", "4", "5", "7"}


def test_demographic_strata(spark):
    rows = [
        ("1", "a", None, None, DAY(2000, 1, 1), DAY(2018, 1, 2), "F", "FELONY", True, 1),
        ("2", "b", None, None, DAY(2000, 1, 1), DAY(2017, 12, 1), "M", "FELONY", False, 0),
        ("3", "c", None, None, None, DAY(2018, 1, 2), None, "VIOLATION", True, 0),
        ("4", "d", None, None, DAY(1950, 1, 1), DAY(2018, 1, 2), "X", None, True, 0),
    ]
    clean = spark.createDataFrame(rows, "person_id string, case_id string, sw_assign_date string, inv_assign_date string, dob date, case_open_date date, gender string, case_type string, indicted boolean, went_to_trial int")
    found = by_key(features.demographic_strata(clean), "age", "age_group", "female", "felony_indictment", "went_to_trial")
    assert found == {"1": (18, "18-24", 1, 1, 1), "2": (17, "<18", 0, 0, 0), "3": (None, None, None, 0, 0), "4": (68, "50+", 0, 0, 0)}


def test_counts_of_frame_values(spark):
    kinds = spark.createDataFrame([("B",), ("A",), ("C",), ("C",), (None,)], "case_type string")
    assert by_key(profile.case_type_counts(kinds)) == {"A": (1, 1), "B": (1, 2), "C": (2, 3)}
    frame = spark.createDataFrame([("en", 1), ("EN", 1), ("en", 0), (None, None), ("es", 0), ("es", 0)], "language string, went_to_trial int")
    found = [tuple(r) for r in profile.frame_value_counts(frame, ["language", "went_to_trial"]).collect()]
    assert sorted(found) == [("language", "EN", 1, 3), ("language", "en", 2, 1), ("language", "es", 2, 2), ("went_to_trial", "0", 3, 1), ("went_to_trial", "1", 2, 2)]


def test_summaries_of_numbers(spark):
    ages = spark.createDataFrame([("F", 1), ("F", 2), ("F", 3), ("F", 10), ("F", None), ("M", 7), ("V", None), (None, 4)], "case_type string, age_of_case int")
    found = by_key(profile.case_duration_by_type(ages))
    assert found == {"F": (4, 4.0, pytest.approx(50**0.5 / 3**0.5), 1.0, 1.75, 2.5, 4.75, 10.0), "M": (1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0)}
    numbers = spark.createDataFrame([(1, None), (4, None)], "one int, none int")
    nothing = (0, *[None] * 7)
    assert by_key(profile.frame_numeric_summary(numbers, ["one", "none"])) == {"one": (2, 2.5, pytest.approx(4.5**0.5), 1.0, 1.75, 2.5, 3.25, 4.0), "none": nothing}
    assert by_key(profile.frame_numeric_summary(numbers.where("false"), ["one", "none"])) == {"one": nothing, "none": nothing}


def test_preview_in_a_total_order(spark):
    columns = "case_id string, person_id string, sw_assign_date string, inv_assign_date string, case_close_date date, docket_number string, indictment_number string, case_type string"
    row = lambda case, person, sw=None, day=None: (case, person, sw, None, day, None, None, "F")
    clean = spark.createDataFrame([row("2", "a"), row("10", "b", "x"), row("10", "c"), row(None, "d"), row("10", "e", None, DAY(2019, 1, 1))], columns).repartition(3)
    order = [(1, "d"), (2, "c"), (3, "e"), (4, "b"), (5, "a")]
    got = lambda **part: sorted((r.position, r.person_id) for r in profile.frame_preview(clean, **part).collect())
    assert got() == order and got(n=2, offset=1) == order[1:3] and got(offset=9) == []
