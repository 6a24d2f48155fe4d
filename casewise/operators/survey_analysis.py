"""What the returned surveys say: answers beside the case asked about, estimates and their error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.config import APPEARANCE_PURPOSES
from casewise.functions.dates import parse_date
from casewise.functions.text import normalize_indictment
from casewise.operators import cleaning, cohort, features, frame
from casewise.operators.responses import QUESTIONS, answers_long, first_form, gender_group, response_rate

FILE, PERSON = cohort.FILE, cohort.PERSON
STRATA = ("felony", "female", "trial")
EXPERIENCES = ("appearances", "only_acd", "case_dismissed", "incarcerated", "social_work_referral", "investigation_referral")
REPLICATES = 200
REPLICATE_SCALE = 0.5


def mailed_people(responses: DataFrame) -> DataFrame:
    """One form for each person and wave: the first one returned, else the first one mailed."""
    order = F.struct((F.coalesce("responded", F.lit(0)) != 1).alias("unanswered"), "response_id")
    rest = ["response_id", "mailed_date", "responded", *QUESTIONS]
    chosen = responses.groupBy("person_id", "wave").agg(F.min_by(F.struct(*rest), order).alias("form"))
    return chosen.select("person_id", "wave", "form.*").withColumn("mailed_date", parse_date("mailed_date"))


def latest_before(forms: DataFrame, closed: DataFrame) -> DataFrame:
    """``forms`` with the case that each person had closed last when the form was mailed.

    Closings and mailings of a person are put in order of date, closings first on equal
    dates, and one pass carries the latest closing along.
    """
    closing = F.struct("case_close_date", F.col(FILE).alias("case_id")).alias("closing")
    dated = closed.select(F.col(PERSON).alias("person_id"), F.col("case_close_date").alias("day"), closing)
    mailed = forms.select("person_id", F.col("mailed_date").alias("day"), F.struct(*forms.columns).alias("form"))
    in_order = Window.partitionBy("person_id").orderBy("day", F.col("form").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = dated.unionByName(mailed, allowMissingColumns=True).withColumn("latest", F.max("closing").over(in_order))
    return both.where("form is not null").select("form.*", "latest.case_id", "latest.case_close_date")


def survey_analysis_file(
    responses: DataFrame,
    demographics: DataFrame,
    cases: DataFrame,
    dispositions: DataFrame,
    sentences: DataFrame,
    case_events: DataFrame,
    results: DataFrame,
    trials: DataFrame,
) -> DataFrame:
    """Each mailed person's answers with the facts of the case closed last before the mailing.

    Only the cases of mailed people, and then only the events and outcomes of the chosen
    cases, take part in the joins.
    """
    forms = mailed_people(responses)
    people = forms.select(F.col("person_id").alias(PERSON)).distinct()
    closed = cases.where((F.col("cas_case_status") == "C") & F.col(FILE).isNotNull()).join(people, PERSON, "left_semi")
    closed = closed.withColumn("case_close_date", cohort.close_date()).where("case_close_date is not null")
    placed = latest_before(forms, closed)

    named = closed.select(
        F.col(PERSON).alias("person_id"), F.col(FILE).alias("case_id"), F.col("case_close_date").alias("closed"),
        (F.col("cas_case_detail") == "FELONY").alias("felony"),
        F.col("cas_docket").alias("docket_number"), F.col("cas_indictment").alias("indictment_number"),
    ).distinct()
    repaired = cleaning.move_misfiled_identifiers(named).withColumn("indictment_number", normalize_indictment("indictment_number"))
    versions = placed.select("person_id", "wave", "mailed_date", "case_id").join(cleaning.with_trial_flag(repaired, trials), ["person_id", "case_id"])
    versions = versions.where("closed <= mailed_date").groupBy("person_id", "wave")
    strata = versions.agg(F.max("felony").alias("felony"), (F.max("went_to_trial") == 1).alias("trial"))

    chosen = placed.where("case_id is not null").select(F.col("case_id").alias(FILE)).distinct()
    of_chosen = lambda rows, key: rows.withColumn(FILE, F.col(key)).join(chosen, FILE, "left_semi").drop(*([FILE] if key != FILE else []))
    undated = chosen.withColumns({"case_open_date": F.lit(None).cast("date"), "case_close_date": F.lit(None).cast("date")})
    facts = (
        features.appearance_features(undated, case_events, APPEARANCE_PURPOSES).select(FILE, "appearances")
        .join(cohort.file_outcomes(of_chosen(dispositions, "dsp_file_number")).select(FILE, "only_acd", "case_dismissed"), FILE, "left")
        .join(features.case_referrals(chosen, results, case_events).select(FILE, "social_work_referral", "investigation_referral"), FILE, "left")
        .withColumnRenamed(FILE, "case_id")
        .join(frame.sentence_flags(of_chosen(sentences, "snt_file_number")).select("case_id", F.col("sentenced_to_incarceration").alias("incarcerated")), "case_id", "left")
    )
    female = demographics.select("person_id", (gender_group() == "F").alias("female"))
    joined = placed.join(strata, ["person_id", "wave"], "left").join(female, "person_id", "left").join(facts, "case_id", "left")
    known = {c: F.coalesce(c, F.lit(False)) for c in STRATA}
    return joined.withColumns(known).select(
        "person_id", "wave", "response_id", "mailed_date", "responded", "case_id", "case_close_date", *STRATA, *EXPERIENCES, *QUESTIONS
    )


def survey_wave_balance(analysis: DataFrame) -> DataFrame:
    """Each stratum's share of a wave's mailed people and of its respondents."""
    counts = analysis.groupBy("wave", *STRATA).agg(F.count("*").alias("mailed"), F.count_if(F.col("responded") == 1).alias("responded"))
    wave = Window.partitionBy("wave")
    shares = {f"{c}_share": F.try_divide(F.col(c), F.sum(c).over(wave)) for c in ("mailed", "responded")}
    return counts.withColumns(shares).withColumn("difference", F.col("responded_share") - F.col("mailed_share"))


def half_years_between(earlier: Column, later: Column) -> Column:
    """Full half years from one date to another; a month's end counts as the end of shorter months."""
    months = (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)
    most = F.floor(months / 6).cast("int")
    return most - F.when(F.add_months(earlier, most * 6) > later, 1).otherwise(0)


def response_by_case_age(analysis: DataFrame) -> DataFrame:
    """Response rate by half years since the case closed; people without a closed case are a group."""
    age = half_years_between(F.col("case_close_date"), F.col("mailed_date")).alias("half_years")
    counts = analysis.groupBy(age).agg(F.count("*").alias("mailed"), F.count_if(F.col("responded") == 1).alias("responded"))
    return counts.withColumn("rate", F.col("responded") / F.col("mailed"))


def experience_answer_correlations(analysis: DataFrame, experiences: Sequence[str] = EXPERIENCES) -> DataFrame:
    """Pearson correlation of every answer with every experience over the respondents, in one pass."""
    pairs = [(q, e, F.col(q).isNotNull() & F.col(e).isNotNull()) for q in QUESTIONS for e in experiences]
    sums = []
    for number, (question, experience, both) in enumerate(pairs):
        x, y = (F.when(both, F.col(c).cast("double")) for c in (question, experience))
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        row = (F.lit(question).alias("question"), F.lit(experience).alias("experience"), F.count_if(both).alias("n"), F.when(varies, F.corr(x, y)).alias("r"))
        sums.append(F.struct(*row).alias(f"pair{number}"))
    wide = analysis.where("responded = 1").agg(*sums)
    return wide.select(F.inline(F.array(*wide.columns)))


def weighted_respondents(responses: DataFrame, population: DataFrame) -> DataFrame:
    """Each wave's respondents with their stratum and weight: people in it over respondents from it."""
    people = population.select("person_id", gender_group().alias("stratum"))
    sizes = people.groupBy("stratum").agg(F.count("*").alias("people"))
    forms = first_form(responses, ["wave", "person_id"], only_responded=True).join(people, "person_id")
    counts = forms.groupBy("wave", "stratum").agg(F.count("*").alias("r"))
    joined = forms.join(counts.join(sizes, "stratum"), ["wave", "stratum"])
    return joined.select("wave", "stratum", "person_id", "r", (F.col("people") / F.col("r")).alias("weight"), *QUESTIONS)


def every_question(responses: DataFrame) -> DataFrame:
    """One row for each wave and question, with the wave's response rate and verdict."""
    questions = F.explode(F.array(*map(F.lit, QUESTIONS))).alias("question")
    return response_rate(responses).select("wave", questions, "rate", "verdict")


def wave_estimates(respondents: DataFrame) -> DataFrame:
    """(wave, question, estimate, respondents, total weight) of the answered questions."""
    answers = answers_long(respondents, ["wave", "weight"]).where("answer is not null")
    total = F.sum("weight")
    return answers.groupBy("wave", "question").agg(
        (F.sum(F.col("weight") * F.col("answer")) / total).alias("estimate"), F.count("*").alias("respondents"), total.alias("total")
    )


def survey_results(responses: DataFrame, population: DataFrame) -> DataFrame:
    """Rate and verdict of each wave, and estimates and bias check of the waves that allow them."""
    estimates = wave_estimates(weighted_respondents(responses, population)).drop("total")
    forms = first_form(responses, ["person_id", "wave"]).where("responded = 1")
    mean = lambda follow_up: F.avg(F.when(F.col("follow_up") == follow_up, F.col("answer")))
    gaps = answers_long(forms, ["wave", "follow_up"]).groupBy("wave", "question").agg((mean(True) - mean(False)).alias("difference"))
    rows = every_question(responses).join(estimates, ["wave", "question"], "left").join(gaps, ["wave", "question"], "left")
    allowed = F.col("verdict") != "stop"
    return rows.select(
        "wave", "question", "rate", "verdict",
        F.when(allowed, F.coalesce("respondents", F.lit(0))).alias("respondents"),
        F.when(allowed, F.col("estimate")).alias("estimate"),
        F.when(F.col("verdict") == "check bias", F.col("difference")).alias("difference"),
    )


def estimates_with_error(responses: DataFrame, respondents: DataFrame, z: float = 1.96) -> DataFrame:
    """Weighted estimates of every wave with their error under stratified sampling, and the change between waves."""
    estimates = wave_estimates(respondents)
    long = answers_long(respondents, ["wave", "stratum", "r", "weight"]).join(estimates, ["wave", "question"])
    pull = F.coalesce(F.col("weight") * (F.col("answer") - F.col("estimate")) / F.col("total"), F.lit(0.0))
    by_stratum = long.withColumn("pull", pull).groupBy("wave", "question", "stratum", "r").agg(F.coalesce(F.var_samp("pull"), F.lit(0.0)).alias("spread"))
    errors = by_stratum.groupBy("wave", "question").agg(F.sqrt(F.sum(F.col("r") * F.col("spread"))).alias("se"))
    rows = every_question(responses).drop("rate").join(estimates.drop("total"), ["wave", "question"], "left").join(errors, ["wave", "question"], "left")
    waves = Window.partitionBy("question").orderBy("wave")
    before = {c: F.lag(c).over(waves) for c in ("estimate", "se")}
    return rows.select(
        "wave", "question", "verdict", F.coalesce("respondents", F.lit(0)).alias("respondents"), "estimate", "se",
        (F.col("estimate") - z * F.col("se")).alias("low"), (F.col("estimate") + z * F.col("se")).alias("high"),
        (F.col("estimate") - before["estimate"]).alias("change"), F.sqrt(F.col("se") ** 2 + before["se"] ** 2).alias("change_se"),
    )


def replicate_weights(respondents: DataFrame, seed: int, replicates: int = REPLICATES, scale: float = REPLICATE_SCALE) -> DataFrame:
    """``replicates`` alternative weights of each respondent, for the error of any statistic.

    Each replicate raises or lowers every weight by a seeded coin toss, balanced within the
    stratum. The error of a statistic is the root mean square of its differences, replicate
    against main weights, divided by ``scale``.
    """
    tosses = respondents.select("wave", "stratum", "person_id", "r", "weight", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("k"))
    toss = F.when(F.xxhash64(F.lit(seed), "wave", "person_id", "k") >= 0, 1.0).otherwise(-1.0)
    tosses = tosses.withColumn("toss", toss)
    balance = tosses.groupBy("wave", "stratum", "k").agg(F.avg("toss").alias("balance"))
    spread = F.coalesce(F.sqrt(F.try_divide(F.col("r"), F.col("r") - 1)), F.lit(0.0))
    weight = F.col("weight") * (1 + scale * spread * (F.col("toss") - F.col("balance")))
    changed = tosses.join(balance, ["wave", "stratum", "k"]).withColumn("changed", F.struct("k", weight.alias("weight")))
    ordered = F.transform(F.sort_array(F.collect_list("changed")), lambda c: c["weight"])
    return changed.groupBy("wave", "person_id", "stratum").agg(F.first("weight").alias("weight"), ordered.alias("replicate_weights"))
