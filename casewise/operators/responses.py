"""Analysis of returned survey forms: rates, answers, bias checks, weights and propensities.

Per-person reductions (the first form of a person) are aggregations keyed by person;
calibration runs on the small table of weighting cells, never on respondent rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.functions.dates import as_date_literal, calendar_age, parse_date
from casewise.functions.text import flag_when
from casewise.operators.sampling import draw_hash

QUESTIONS: tuple[str, ...] = tuple(f"q{i}" for i in range(1, 9))
ANSWERS: tuple[int, ...] = (1, 2, 3, 4, 5)


def response_rate(responses: DataFrame, stop_at: float = 0.6, check_below: float = 0.8) -> DataFrame:
    """Per wave: people mailed, people who responded, the rate and the verdict."""
    per_person = responses.groupBy("wave", "person_id").agg(F.max("responded").alias("r"))
    out = per_person.groupBy("wave").agg(
        F.count(F.lit(1)).alias("mailed"), F.count(F.when(F.col("r") == 1, 1)).alias("responded")
    )
    rate = (F.col("responded") / F.col("mailed")).cast("double")
    return out.select(
        "wave", "mailed", "responded", rate.alias("rate"),
        F.when(rate <= stop_at, F.lit("stop")).when(rate < check_below, F.lit("check bias")).otherwise(F.lit("good")).alias(
            "verdict"
        ),
    )


def first_form(responses: DataFrame, keys: Sequence[str], only_responded: bool = False) -> DataFrame:
    """Per ``keys``, the form with the smallest response_id (among responded forms if asked)."""
    rows = responses.filter(F.col("responded") == 1) if only_responded else responses
    rest = [c for c in responses.columns if c not in keys and c != "response_id"]
    first = F.min(F.struct("response_id", *rest)).alias("_f")
    return rows.groupBy(*keys).agg(first).select(*keys, "_f.*")


def answers_long(forms: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per form and question: ``question`` and ``answer`` (NULL if skipped)."""
    return forms.select(
        *keep,
        F.explode(F.array(*[F.struct(F.lit(q).alias("question"), F.col(q).alias("answer")) for q in QUESTIONS])).alias("_qa"),
    ).select(*keep, "_qa.question", "_qa.answer")


def answer_distribution(responses: DataFrame) -> DataFrame:
    """Per wave, question and answer 1-5: count, answered and share, empty values included."""
    forms = first_form(responses, ["wave", "person_id"], only_responded=True)
    long = answers_long(forms, ["wave"]).filter(F.col("answer").isNotNull())
    counts = long.groupBy("wave", "question", "answer").agg(F.count(F.lit(1)).alias("count"))
    answered = long.groupBy("wave", "question").agg(F.count(F.lit(1)).alias("answered"))
    grid = (
        responses.select("wave").distinct()
        .withColumn("question", F.explode(F.array(*[F.lit(q) for q in QUESTIONS])))
        .withColumn("answer", F.explode(F.array(*[F.lit(a) for a in ANSWERS])))
    )
    out = grid.join(counts, ["wave", "question", "answer"], "left").join(answered, ["wave", "question"], "left")
    answered_n = F.coalesce(F.col("answered"), F.lit(0))
    count_n = F.coalesce(F.col("count"), F.lit(0))
    return out.select(
        "wave", "question", F.col("answer").cast("int").alias("answer"),
        count_n.cast("bigint").alias("count"), answered_n.cast("bigint").alias("answered"),
        F.when(answered_n > 0, count_n / answered_n).cast("double").alias("share"),
    )


def nonresponse_check(responses: DataFrame) -> DataFrame:
    """Per question: first-round and follow-up respondents' n, mean and variance, and the gap."""
    forms = first_form(responses, ["person_id", "wave"]).filter(F.col("responded") == 1)
    long = answers_long(forms, ["follow_up"]).filter(F.col("answer").isNotNull())
    a = F.col("answer").cast("double")
    first, follow = ~F.col("follow_up"), F.col("follow_up")
    out = long.groupBy("question").agg(
        F.count(F.when(first, 1)).alias("resp_n"),
        F.avg(F.when(first, a)).alias("resp_mean"),
        F.var_samp(F.when(first, a)).alias("resp_var"),
        F.count(F.when(follow, 1)).alias("follow_n"),
        F.avg(F.when(follow, a)).alias("follow_mean"),
        F.var_samp(F.when(follow, a)).alias("follow_var"),
    )
    questions = responses.sparkSession.createDataFrame([(q,) for q in QUESTIONS], "question string")
    out = questions.join(out, "question", "left")
    return out.select(
        "question",
        F.coalesce("resp_n", F.lit(0)).cast("bigint").alias("resp_n"), "resp_mean",
        F.when(F.col("resp_n") >= 2, F.col("resp_var")).alias("resp_var"),
        F.coalesce("follow_n", F.lit(0)).cast("bigint").alias("follow_n"), "follow_mean",
        F.when(F.col("follow_n") >= 2, F.col("follow_var")).alias("follow_var"),
        (F.col("follow_mean") - F.col("resp_mean")).alias("difference"),
    )


def gender_group(gender: str = "gender") -> Column:
    return F.coalesce(F.get(F.col(gender), 0), F.lit("unknown"))


def weighted_estimates(responses: DataFrame, population: DataFrame, wave: int = 3) -> DataFrame:
    """Per question: stratum-weighted mean answer of the wave's respondents."""
    pop = population.select("person_id", gender_group().alias("stratum"))
    sizes = pop.groupBy("stratum").agg(F.count(F.lit(1)).alias("N"))
    forms = first_form(responses.filter(F.col("wave") == wave), ["person_id"], only_responded=True)
    resp = forms.join(pop, "person_id")
    counts = resp.groupBy("stratum").agg(F.count(F.lit(1)).alias("r"))
    weighted = resp.join(sizes, "stratum").join(counts, "stratum").withColumn("w", F.col("N") / F.col("r"))
    long = answers_long(weighted, ["w"]).filter(F.col("answer").isNotNull())
    out = long.groupBy("question").agg(
        (F.sum(F.col("w") * F.col("answer")) / F.sum("w")).alias("estimate"),
        F.count(F.lit(1)).alias("respondents"),
        F.sum("w").cast("double").alias("weight_sum"),
    )
    questions = responses.sparkSession.createDataFrame([(q,) for q in QUESTIONS], "question string")
    return questions.join(out, "question", "left").select(
        "question", "estimate", F.coalesce("respondents", F.lit(0)).cast("bigint").alias("respondents"),
        F.coalesce("weight_sum", F.lit(0.0)).alias("weight_sum"),
    )


CORRELATION_PAIRS: tuple[tuple[str, str], ...] = (
    ("q1", "q2"), ("q1", "q3"), ("q2", "q4"), ("q3", "q5"), ("q5", "q6"), ("q7", "q8"),
)


def response_correlations(responses: DataFrame, pairs: Sequence[tuple[str, str]] = CORRELATION_PAIRS) -> DataFrame:
    """Pearson correlation and n for each stated question pair, one pass over first forms."""
    forms = first_form(responses, ["person_id"], only_responded=True)
    aggs = []
    for i, (x, y) in enumerate(pairs):
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xv, yv = F.when(both, F.col(x).cast("double")), F.when(both, F.col(y).cast("double"))
        aggs += [
            F.count(F.when(both, 1)).alias(f"n{i}"),
            F.corr(xv, yv).alias(f"r{i}"),
            F.var_samp(xv).alias(f"vx{i}"),
            F.var_samp(yv).alias(f"vy{i}"),
        ]
    wide = forms.agg(*aggs)
    rows = [
        F.struct(
            F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"n{i}").cast("bigint").alias("n"),
            F.when((F.col(f"n{i}") >= 2) & (F.col(f"vx{i}") > 0) & (F.col(f"vy{i}") > 0), F.col(f"r{i}")).alias("r"),
        )
        for i, (x, y) in enumerate(pairs)
    ]
    return wide.select(F.inline(F.array(*rows)))


RAKE_AGE_EDGES: tuple[int, ...] = (25, 35, 50)


def rake_age_group(age: Column, edges: Sequence[int] = RAKE_AGE_EDGES) -> Column:
    out = F.when(age < edges[0], F.lit(f"<{edges[0]}"))
    for lo, hi in zip(edges, edges[1:]):
        out = out.when(age < hi, F.lit(f"{lo}-{hi - 1}"))
    return out.otherwise(F.lit(f"{edges[-1]}+"))


def rake(cells: dict[tuple[str, str], int], rows_target: dict[str, float], cols_target: dict[str, float],
         tolerance: float = 1e-10, max_rounds: int = 1000) -> dict[tuple[str, str], float]:
    """Iterative proportional fitting of per-cell weights (one weight per respondent in a cell)."""
    w = {k: 1.0 for k in cells}
    for _ in range(max_rounds):
        for axis, target in ((0, rows_target), (1, cols_target)):
            totals: dict[str, float] = {}
            for k, n in cells.items():
                totals[k[axis]] = totals.get(k[axis], 0.0) + n * w[k]
            for k in w:
                w[k] *= target[k[axis]] / totals[k[axis]]
        done = True
        for axis, target in ((0, rows_target), (1, cols_target)):
            totals = {}
            for k, n in cells.items():
                totals[k[axis]] = totals.get(k[axis], 0.0) + n * w[k]
            if any(abs(totals[c] - target[c]) > tolerance * target[c] for c in totals):
                done = False
        if done:
            break
    return w


def raked_weights(responses: DataFrame, population: DataFrame, as_of: dt.date) -> DataFrame:
    """Respondent weights matching the population's gender-group and age-group margins.

    Every respondent of a cell (gender group x age group) shares one weight, so the
    fitting runs on the cell counts, a table of at most a few dozen rows.
    """
    pop = population.filter(F.col("dob").isNotNull()).select(
        "person_id",
        gender_group().alias("gender_group"),
        rake_age_group(calendar_age("dob", as_date_literal(as_of))).alias("age_group"),
    )
    resp = pop.join(responses.filter(F.col("responded") == 1).select("person_id").distinct(), "person_id", "left_semi")
    cells = {(r.gender_group, r.age_group): r.n for r in resp.groupBy("gender_group", "age_group").agg(F.count(F.lit(1)).alias("n")).collect()}
    g_present = {g for g, _ in cells}
    a_present = {a for _, a in cells}
    g_target = {r.gender_group: float(r.n) for r in pop.groupBy("gender_group").agg(F.count(F.lit(1)).alias("n")).collect() if r.gender_group in g_present}
    a_target = {r.age_group: float(r.n) for r in pop.groupBy("age_group").agg(F.count(F.lit(1)).alias("n")).collect() if r.age_group in a_present}
    spark = responses.sparkSession
    if not cells:
        return spark.createDataFrame([], "person_id string, gender_group string, age_group string, weight double")
    weights = rake(cells, g_target, a_target)
    table = spark.createDataFrame([(g, a, w) for (g, a), w in weights.items()], "gender_group string, age_group string, weight double")
    return resp.join(F.broadcast(table), ["gender_group", "age_group"]).select("person_id", "gender_group", "age_group", "weight")


def propensity_features(responses: DataFrame, demographics: DataFrame, cases: DataFrame) -> DataFrame:
    """Per mailed person: label and features known at their first mailing."""
    people = responses.groupBy("person_id").agg(
        F.max(flag_when(F.col("responded") == 1)).alias("responded"),
        F.min(parse_date("mailed_date")).alias("mailed"),
    )
    demo = demographics.select(
        "person_id", "dob",
        F.coalesce(F.get(F.col("gender"), 0), F.lit("unknown")).alias("gender"),
        F.array_join("language", ", ").alias("language"),
    )
    history = (
        cases.select(
            F.col("cas_aliasid").alias("person_id"), "cas_file_number", "cas_case_detail",
            parse_date("cas_open_date").alias("o"), parse_date("cas_closed_date").alias("c"),
        )
        .join(people.select("person_id", "mailed"), "person_id")
        .filter(F.col("o") < F.col("mailed"))
        .groupBy("person_id")
        .agg(
            F.count_distinct("cas_file_number").alias("prior_cases"),
            F.max(flag_when(F.col("cas_case_detail") == "FELONY")).alias("any_felony"),
            F.max(F.when(F.col("c") <= F.col("mailed"), F.col("c"))).alias("last_close"),
        )
    )
    feats = people.join(demo, "person_id", "left").join(history, "person_id", "left")
    return feats.select(
        "person_id", "responded",
        F.coalesce(calendar_age("dob", "mailed").cast("double"), F.lit(-1.0)).alias("age"),
        flag_when(F.col("dob").isNull()).cast("double").alias("age_missing"),
        F.coalesce("gender", F.lit("unknown")).alias("gender"),
        F.coalesce("language", F.lit("unknown")).alias("language"),
        F.coalesce("prior_cases", F.lit(0)).cast("double").alias("prior_cases"),
        F.coalesce("any_felony", F.lit(0)).cast("double").alias("any_felony"),
        F.coalesce(F.datediff("mailed", "last_close").cast("double"), F.lit(-1.0)).alias("days_since_close"),
        flag_when(F.col("last_close").isNull()).cast("double").alias("no_close"),
    )


def response_propensity_model(features: DataFrame) -> DataFrame:
    """Logistic-regression propensity of responding, fitted and scored with Spark ML."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    numeric = ["age", "age_missing", "prior_cases", "any_felony", "days_since_close", "no_close"]
    stages = [
        StringIndexer(inputCols=["gender", "language"], outputCols=["gender_i", "language_i"], handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=["gender_i", "language_i"], outputCols=["gender_v", "language_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + ["gender_v", "language_v"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=0.0, standardization=True),
    ]
    data = features.withColumn("label", F.col("responded").cast("double"))
    model = Pipeline(stages=stages).fit(data)
    scored = model.transform(data)
    p = vector_to_array("probability")[1]
    return scored.select("person_id", F.col("responded").cast("int").alias("responded"), p.alias("propensity"))


def propensity_adjusted_weights(responses: DataFrame, propensities: DataFrame) -> DataFrame:
    """Per wave and respondent: 1 / propensity, scaled to sum to the people mailed in the wave."""
    per = responses.groupBy("wave", "person_id").agg(F.max("responded").alias("r"))
    mailed = per.groupBy("wave").agg(F.count(F.lit(1)).alias("mailed"))
    resp = per.filter(F.col("r") == 1).join(propensities.select("person_id", "propensity"), "person_id")
    raw = resp.withColumn("raw", 1.0 / F.col("propensity"))
    totals = raw.groupBy("wave").agg(F.sum("raw").alias("total"))
    return raw.join(totals, "wave").join(mailed, "wave").select(
        F.col("wave").cast("int").alias("wave"), "person_id", "propensity",
        (F.col("raw") * F.col("mailed") / F.col("total")).alias("weight"),
    )


def nonresponse_followup_draw(responses: DataFrame, wave: int, n: int, seed: int) -> DataFrame:
    """A seeded uniform draw of up to ``n`` people who did not respond in ``wave``."""
    people = (
        responses.filter(F.col("wave") == wave)
        .groupBy("person_id")
        .agg(F.max("responded").alias("r"))
        .filter(F.coalesce(F.col("r"), F.lit(0)) != 1)
    )
    return (
        people.withColumn("_draw", draw_hash(seed, f"followup{wave}", ["person_id"]))
        .orderBy("_draw", "person_id")
        .limit(n)
        .select(F.lit(wave).cast("int").alias("wave"), "person_id")
    )
