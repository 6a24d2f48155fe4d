"""The analysis of returned surveys on hand-written rows and on populations made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from casewise.operators import people, survey_analysis
from casewise.plans import analysis as jobs
from casewise.sources.tables import Tables, declared_schema


def table(spark, name, *rows):
    schema = declared_schema(name)
    return spark.createDataFrame([tuple(row.get(f) for f in schema.fieldNames()) for row in rows], schema)


def closed_case(person, file, closed, status="C", **more):
    return {"cas_aliasid": person, "cas_file_number": file, "cas_closed_date": closed, "cas_case_status": status, "cas_case_detail": "MISDEMEANOR"} | more


def form(response_id, person, wave, mailed, responded=0, **answers):
    return {"response_id": response_id, "person_id": person, "wave": wave, "mailed_date": mailed, "responded": responded, "follow_up": False} | answers


@pytest.fixture(scope="module")
def analysis(spark):
    responses = table(
        spark, "survey_responses",
        form(1, "A", 1, "20170601"), form(2, "A", 1, "20170601", 1, q1=4), form(3, "A", 2, "20180601", 1, q1=2),
        form(4, "B", 1, "20170601", 1, q1=5), form(5, "C", 1, "20170601"),
    )
    cases = table(
        spark, "case_files",
        closed_case("A", "10", "20170601", cas_docket="1234-2017"), closed_case("A", "9", "6/1/2017", cas_case_detail="FELONY"),
        closed_case("A", "9", "20170701"), closed_case("A", "11", "20171231", cas_case_detail="FELONY"), closed_case("A", "12", "20180602"),
        closed_case("B", "20", "20170602"), closed_case("B", "21", "20170101", "O"), closed_case("Z", "30", "20170101"),
    )
    file = survey_analysis.survey_analysis_file(
        responses,
        people.person_demographics(table(spark, "name_records", {"nam_nameid": "1", "nam_alias_link": "A", "nam_gender": "F"})),
        cases,
        table(spark, "dispositions", {"dsp_file_number": "11", "dsp_action": "DISM"}),
        table(spark, "sentences", {"snt_file_number": "9", "snt_type": "JAIL"}),
        table(spark, "case_events", *({"evt_file_number": "9", "evt_purpose": "ARR", "evt_event_date": d} for d in ("20170101", "20170101", "20170102"))),
        table(spark, "case_results", {"res_file_number": "11", "res_code": "SW ASSIGNED"}),
        table(spark, "trial_list", {"indictment": "1234-2017"}),
    )
    return file.persist()


def test_the_case_closed_last_before_each_mailing(analysis):
    rows = {(r.person_id, r.wave): r for r in analysis.collect()}
    assert len(rows) == 4
    first, second = rows["A", 1], rows["A", 2]
    assert (first.response_id, first.case_id, first.case_close_date, first.q1) == (2, "9", dt.date(2017, 6, 1), 4)
    assert (first.felony, first.female, first.trial, first.appearances, first.incarcerated) == (True, True, False, 2, 1)
    assert (second.case_id, second.felony, second.case_dismissed, second.only_acd, second.social_work_referral) == ("11", True, 1, 0, 1)
    assert (second.appearances, second.incarcerated) == (0, None)
    for person in "BC":
        assert tuple(rows[person, 1])[5:16] == (None, None, False, False, False, *[None] * 6)


def test_balance_and_case_age(analysis):
    balance = {tuple(r)[:4]: tuple(r)[4:] for r in survey_analysis.survey_wave_balance(analysis).collect()}
    assert balance[1, True, True, False] == (1, 1, pytest.approx(1 / 3), 0.5, pytest.approx(1 / 6))
    assert balance[1, False, False, False] == (2, 1, pytest.approx(2 / 3), 0.5, pytest.approx(-1 / 6))
    ages = {r.half_years: (r.mailed, r.responded, r.rate) for r in survey_analysis.response_by_case_age(analysis).collect()}
    assert ages == {0: (2, 2, 1.0), None: (2, 1, 0.5)}


def test_half_years_clamp_at_the_end_of_a_month(spark):
    days = [("2017-08-30", "2018-02-28", 1), ("2017-08-31", "2018-02-27", 0), ("2017-01-01", "2017-01-01", 0), ("2016-02-29", "2018-02-28", 4)]
    rows = spark.createDataFrame(days, "a string, b string, k int")
    assert rows.where(survey_analysis.half_years_between(F.to_date("a"), F.to_date("b")) != F.col("k")).count() == 0


def test_correlations_equal_numpy(spark, medium_dir):
    file = jobs.survey_analysis_file(spark, medium_dir).persist()
    rows = file.where("responded = 1").toPandas()
    for r in survey_analysis.experience_answer_correlations(file).collect():
        both = rows[[r.question, r.experience]].dropna().astype(float)
        assert r.n == len(both)
        if both.nunique().min() > 1:
            assert r.r == pytest.approx(np.corrcoef(both.T)[0, 1])
        else:
            assert r.r is None


def test_results_are_withheld_from_waves_with_few_answers(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        t, rows = Tables(spark, folder), jobs.survey_results_job(spark, folder).collect()
        assert len(rows) == 8 * t.survey_responses.select("wave").distinct().count()
        for r in rows:
            assert (r.respondents is None) == (r.verdict == "stop")
            assert r.estimate is None or 1 <= r.estimate <= 5 and r.verdict != "stop"
            assert r.difference is None or r.verdict == "check bias"


def test_intervals_cover_the_true_mean_and_replicates_agree(spark):
    """Every wave is a new sample of one population, so the share of intervals with the true mean is known."""
    random.seed(12)
    answers = {f"{g}{n}": random.choice(values) for g, size, values in (("F", 300, [1, 2, 2, 3]), ("M", 900, [2, 4, 5, 5])) for n in range(size)}
    truth, rows = sum(answers.values()) / len(answers), []
    for wave in range(200):
        for person in random.sample([p for p in answers if p[0] == "F"], 20) + random.sample([p for p in answers if p[0] == "M"], 25):
            rows.append(form(len(rows), person, wave, "20170601", 1, q1=answers[person], q2=None if random.random() < 0.3 else 3))
    responses = table(spark, "survey_responses", *rows)
    population = spark.createDataFrame([(p, [p[0]]) for p in answers], "person_id string, gender array<string>")
    respondents = survey_analysis.weighted_respondents(responses, population).persist()
    found = {(r.wave, r.question): r for r in survey_analysis.estimates_with_error(responses, respondents).collect()}
    covered = [found[w, "q1"].low <= truth <= found[w, "q1"].high for w in range(200)]
    assert 0.9 <= np.mean(covered) <= 0.99
    assert found[5, "q2"].se == pytest.approx(0) and found[5, "q3"].estimate is None and found[5, "q3"].respondents == 0
    assert found[5, "q1"].change == pytest.approx(found[5, "q1"].estimate - found[4, "q1"].estimate)
    weights = survey_analysis.replicate_weights(respondents.where("wave < 3"), seed=7)
    joined = weights.join(respondents.select("wave", "person_id", "q1"), ["wave", "person_id"]).toPandas()
    for wave, group in joined.groupby("wave"):
        replicates, answer = np.stack(group["replicate_weights"]), group["q1"].to_numpy(float)
        assert replicates.min() > 0
        estimates = answer @ replicates / replicates.sum(axis=0)
        error = np.sqrt(np.mean((estimates - found[wave, "q1"].estimate) ** 2)) / survey_analysis.REPLICATE_SCALE
        assert error == pytest.approx(found[wave, "q1"].se, rel=0.2)
