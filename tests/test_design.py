"""Survey design and response analyses: SQL agreement and the laws of the draws and weights."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casewise.operators import design as ops
from casewise.plans import compare, design, design_sql
from casewise.sources.tables import Tables

CHECKED = [
    "response_rate", "answer_distribution", "nonresponse_check",
    "response_correlations",
]


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_design_job_matches_sql(spark, request, name, folder):
    source = request.getfixturevalue(folder)
    sql = getattr(design_sql, name.upper() + "_SQL")
    same_columns, extra, missing = compare.diff(getattr(design, name)(spark, source), sql, source)
    assert same_columns
    assert not extra, list(extra)[:3]
    assert not missing, list(missing)[:3]


def test_largest_remainder_by_hand():
    sizes = {(False,): 10, (True,): 2}
    weights = {(False,): 10.0, (True,): 4.0}
    # 6 * 10/14 = 4.29 and 6 * 4/14 = 1.71: floors 4 and 1, the leftover goes to 0.71.
    assert ops.largest_remainder(sizes, weights, 6) == {(False,): 4, (True,): 2}
    # 10 * 4/14 = 2.86 rounds to 3 > 2, so the small stratum is capped and the rest re-shared.
    assert ops.largest_remainder(sizes, weights, 10) == {(False,): 8, (True,): 2}
    assert ops.largest_remainder(sizes, weights, 50) == sizes


def test_stratified_sample_laws(spark, medium_dir):
    units = design.units_of(Tables(spark, medium_dir))
    allocation = ops.allocate(units, 40)
    alloc = {(r.felony, r.female, r.trial): r.allocation for r in allocation.collect()}
    assert sum(alloc.values()) == min(40, units.count())
    a = ops.stratified_draw(units, allocation, 1).collect()
    b = ops.stratified_draw(units.repartition(5), allocation, 1).collect()
    c = ops.stratified_draw(units, allocation, 2).collect()
    assert sorted(a) == sorted(b)
    assert {r.person_id for r in a} != {r.person_id for r in c}
    assert len({r.person_id for r in a}) == len(a)
    got: dict = {}
    for r in a:
        got[(r.felony, r.female, r.trial)] = got.get((r.felony, r.female, r.trial), 0) + 1
    assert got == {k: v for k, v in alloc.items() if v}
    reps = {r.person_id: r.case_id for r in units.collect()}
    assert all(reps[r.person_id] == r.case_id for r in a)


def test_raked_weights_match_margins(spark, medium_dir):
    out = design.raked_weights(spark, medium_dir)
    assert out.count() > 0
    by_gender = {r.gender_group: r.w for r in out.groupBy("gender_group").agg(F.sum("weight").alias("w")).collect()}
    from casewise.operators.people import person_demographics
    from casewise.operators.responses import gender_group

    pop = person_demographics(Tables(spark, medium_dir).name_records).filter("dob is not null")
    target = {r.g: r.n for r in pop.groupBy(gender_group().alias("g")).agg(F.count(F.lit(1)).alias("n")).collect()}
    for g, w in by_gender.items():
        assert abs(w - target[g]) <= 1e-6 * target[g]


def test_propensity_weights_sum_to_mailed(spark, medium_dir):
    w = design.propensity_adjusted_weights(spark, medium_dir).collect()
    rates = {r.wave: r.mailed for r in design.response_rate(spark, medium_dir).collect()}
    for wave, mailed in rates.items():
        mine = [r for r in w if r.wave == wave]
        if mine:
            assert abs(sum(r.weight for r in mine) - mailed) <= 1e-9 * mailed
            assert all(r.weight > 0 and 0 < r.propensity < 1 for r in mine)
            ordered = sorted(mine, key=lambda r: r.propensity)
            assert all(x.weight >= y.weight - 1e-12 for x, y in zip(ordered, ordered[1:]))


def test_propensity_model_quality(spark, medium_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scores = design.response_propensity_model(spark, medium_dir)
    rows = scores.collect()
    mean_p = sum(r.propensity for r in rows) / len(rows)
    rate = sum(r.responded for r in rows) / len(rows)
    assert abs(mean_p - rate) <= 0.03
    auc = BinaryClassificationEvaluator(rawPredictionCol="propensity", labelCol="label").evaluate(
        scores.withColumn("label", F.col("responded").cast("double"))
    )
    assert auc >= 0.55


def test_followup_draw_laws(spark, medium_dir):
    a = {r.person_id for r in design.nonresponse_followup_draw(spark, medium_dir, seed=1).collect()}
    b = {r.person_id for r in design.nonresponse_followup_draw(spark, medium_dir, seed=2).collect()}
    responses = Tables(spark, medium_dir).survey_responses.filter("wave = 3")
    responded = {r.person_id for r in responses.filter("responded = 1").collect()}
    mailed = {r.person_id for r in responses.collect()}
    assert len(a) == min(50, len(mailed - responded))
    assert a <= mailed - responded
    assert a != b or len(mailed - responded) <= 50
