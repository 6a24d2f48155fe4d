"""Hidden identities, record linkage, redaction and address checks; all people here are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from casewise.operators import linkage, mailing_review, redaction
from casewise.plans import identity, population, survey
from casewise.sources.tables import EXPORT_COLUMNS, Tables


def export(spark, table, rows):
    """Rows of an export, given by the columns that matter."""
    columns = EXPORT_COLUMNS[table]
    return spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows], ", ".join(f"{c} string" for c in columns))


def smallest_reachable(links):
    group = {x: x for link in links for x in link}
    while True:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group


def test_joined_groups_find_the_smallest_id_reachable(spark):
    random.seed(4)
    links = [(str(random.randrange(300)), str(random.randrange(300))) for _ in range(170)]
    links += [(f"x{n:03}", f"x{n + 1:03}") for n in range(200)] + [("self", "self")]
    got = linkage.joined_groups(spark.createDataFrame(links, "a string, b string")).collect()
    expected = smallest_reachable([link for link in links if link[0] != link[1]])
    assert len(got) == len(expected) and {r.id: r.group_id for r in got} == expected
    assert linkage.joined_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_exclusions_reach_all_ids_of_a_human_being(spark):
    names = export(spark, "name_records", [
        {"nam_nameid": "1", "nam_alias_link": "1", "nam_nysid": "S"}, {"nam_nameid": "2", "nam_alias_link": "2", "nam_nysid": "S"},
        {"nam_nameid": "3", "nam_alias_link": "2"}, {"nam_nameid": "4", "nam_alias_link": "4"}, {"nam_nameid": "5", "nam_alias_link": "4"},
        {"nam_nameid": "6", "nam_alias_link": "6"}, {"nam_nameid": "6", "nam_alias_link": "6"},
    ])
    cases = export(spark, "case_files", [
        {"cas_file_number": "a", "cas_aliasid": "3", "cas_case_status": "O"}, {"cas_file_number": "b", "cas_aliasid": "1", "cas_case_status": "C"},
        {"cas_file_number": "c", "cas_aliasid": "5"}, {"cas_file_number": "d", "cas_aliasid": "6", "cas_case_status": "O"},
    ])
    outcomes = export(spark, "dispositions", [{"dsp_file_number": "c", "dsp_action": "730"}, {"dsp_file_number": "a", "dsp_action": "730 "}])
    people = spark.createDataFrame([("1",), ("2",), ("4",), ("6",)], "person_id string")
    got = sorted(map(tuple, linkage.hidden_exclusions(people, names, cases, outcomes).collect()))
    assert got == [("1", "1", 3, 1, 0), ("2", "1", 3, 1, 0), ("4", "4", 2, 0, 1)]


def test_linkage_finds_state_ids_again(spark, medium_dir):
    names = Tables(spark, medium_dir).name_records
    pairs = linkage.relink_people(names).cache()
    ids = names.dropDuplicates(["nam_nameid"]).where("nam_nysid is not null").select("nam_nameid", "nam_nysid")
    known = pairs.join(ids.toDF("record_a", "a"), "record_a").join(ids.toDF("record_b", "b"), "record_b")
    same = known.where("a = b").count()
    sizes = ids.groupBy("nam_nysid").count()
    assert same >= 0.6 * sizes.agg(F.sum(F.expr("count * (count - 1) / 2"))).first()[0]
    assert same >= 0.8 * known.count()
    assert pairs.select("record_a", "record_b").distinct().count() == pairs.count() == pairs.where("record_a < record_b and probability between 0.5 and 1").count()


def test_one_wrong_letter_always_links(spark):
    person = {"nam_first_name": "Ana", "nam_dob": "19800102", "nam_gender": "F"}
    lasts = {"1": "Morales", "2": " MORALEZ", "3": "Morale", "4": "Okafor"}
    rows = [person | {"nam_nameid": n, "nam_alias_link": n, "nam_last_name": last} for n, last in lasts.items()]
    rows += [{"nam_nameid": "9", "nam_alias_link": "9"}, rows[0]]
    got = {(r.record_a, r.record_b) for r in linkage.relink_people(export(spark, "name_records", rows)).collect()}
    assert {("1", "2"), ("1", "3")} <= got and not any("9" in pair for pair in got)
    assert linkage.relink_people(export(spark, "name_records", [])).count() == 0


@pytest.mark.parametrize("text, values, expected", [
    ("ANA met Anatol, ana.", ["Ana"], ("[redacted] met Anatol, [redacted].", 2)),
    ("docket 12/34/56 here", ["12/34", "34/56"], ("docket [redacted] here", 1)),
    ("a+b and aab", ["a+b"], ("[redacted] and aab", 1)),
    ("Zoé, not Zoe", ["Zoé"], ("[redacted], not Zoe", 1)),
    ("nothing", [], ("nothing", 0)),
])
def test_redaction_of_whole_words(text, values, expected):
    assert redaction.redact(text, values) == expected


def test_comments_lose_only_their_own_persons_values(spark):
    responses = spark.createDataFrame(
        [(1, 1, "p", "Mr. Smith-Jones and Lee, case 77, lawyer qx"), (2, 1, "q", "Lee"), (3, 1, "p", " \n"), (4, 2, None, "Smith")],
        "response_id long, wave int, person_id string, comment string",
    )
    names = export(spark, "name_records", [{"nam_nameid": "1", "nam_alias_link": "p", "nam_last_name": "SMITH-JONES", "nam_middle_name": "M"}] * 2)
    cases = export(spark, "case_files", [{"cas_file_number": "77", "cas_aliasid": "p", "cas_atty": " QX "}])
    got = {r.response_id: (r.comment, r.redactions) for r in redaction.redacted_comments(responses, names, cases).collect()}
    assert got == {1: ("Mr. [redacted]-[redacted] and Lee, case [redacted], lawyer [redacted]", 4), 2: ("Lee", 0), 4: ("Smith", 0)}


def test_addresses_near_a_facility_or_shared_by_many(spark):
    address = "person_id string, adr_street1 string, adr_city string"
    rows = [("a", "12 Hopp Street, Apt 3", "X"), ("b", "13 Hope St", "X"), *((f"c{n}", "9 Elm  Ave", None) for n in range(5)), ("d", "9 ELM AVE", "Y")]
    people = spark.createDataFrame(rows, address)
    facilities = spark.createDataFrame([(7, "SHELTER", "12 HOPE ST"), (5, "HOSPITAL", "12 Hope St"), (1, "JAIL", "13 Hope St")], "facility_id long, facility_kind string, street string")
    got = {r.person_id: tuple(r)[1:] for r in mailing_review.address_review_list(people, people, facilities).collect()}
    shared = ("9 ELM AVE", None, None, None, 5)
    assert got == {"a": ("12 HOPP ST, APT 3", "X", 5, 1, 1)} | {f"c{n}": shared for n in range(5)}


def test_population_holds_every_mailable_person_of_the_frame(spark, odd_dir):
    rows = population.population_dataset(spark, odd_dir).cache()
    frame = {r.person_id for r in survey.clean_frame(spark, odd_dir).select("person_id").collect()}
    mailable = {r.person_id for r in identity.mailable_people(spark, odd_dir).select("person_id").collect()}
    assert {r.person_id for r in rows.select("person_id").collect()} == frame & mailable
    assert rows.distinct().count() == rows.count() > 0
