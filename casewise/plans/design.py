"""Survey design and response-analysis jobs over an export folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from casewise.config import APPEARANCE_PURPOSES, EXPORT_AS_OF
from casewise.operators import design, features, identity, people, responses
from casewise.plans.survey import DEFAULT_SEED, cohort_clean_frame, rules_for, write_csv
from casewise.session import output_dir, reliable_checkpoint, store_table
from casewise.sources.tables import Tables


def units_of(t: Tables, as_of: dt.date = EXPORT_AS_OF, months: int = 6, mailable_only: bool = False) -> DataFrame:
    """One row per person of the cleaned frame (their latest case), written once for reuse."""
    clean = cohort_clean_frame(t, rules_for(as_of, months))
    units = design.person_level_frame(clean, keep_all=True)
    if mailable_only:
        from casewise.plans.survey import cohort_people

        latest = identity.latest_address(t.addresses, t.name_records)
        mailable = identity.mailable_people(cohort_people(t, rules_for(as_of, months)), latest, t.facilities)
        units = units.join(mailable.select("person_id"), "person_id", "left_semi")
    return reliable_checkpoint(units)


def person_level_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return design.person_level_frame(cohort_clean_frame(Tables(spark, source_dir), rules_for()))


def allocate_sample(spark: SparkSession, source_dir: str, total: int = 600) -> DataFrame:
    return design.allocate(units_of(Tables(spark, source_dir)), total)


def stratified_sample(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED, total: int = 600) -> DataFrame:
    units = units_of(Tables(spark, source_dir))
    return design.stratified_draw(units, design.allocate(units, total), seed)


def _mailing(t: Tables, units: DataFrame, drawn: DataFrame, as_of: dt.date) -> DataFrame:
    appearances = design.appearance_counts(drawn.select("case_id"), t.case_events, APPEARANCE_PURPOSES)
    custody = features.incarceration_status(t.sentences, as_of)
    return design.mailing_list(
        drawn, units, identity.person_identity(t.name_records, t.case_files),
        identity.latest_address(t.addresses, t.name_records), appearances, custody,
    )


def mailing_list(
    spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED, total: int = 600, path: str | None = None
) -> DataFrame:
    """The contact list of the stratified sample, written as CSV with a header."""
    t = Tables(spark, source_dir)
    units = units_of(t)
    drawn = design.stratified_draw(units, design.allocate(units, total), seed)
    out = reliable_checkpoint(_mailing(t, units, drawn, EXPORT_AS_OF))
    write_csv(out, path or output_dir(spark, "mailing", f"mailing_list_seed{seed}"))
    return out


def stratified_survey_design(
    spark: SparkSession,
    source_dir: str,
    seed: int = DEFAULT_SEED,
    total: int = 600,
    as_of: dt.date = EXPORT_AS_OF,
    months: int = 36,
    path: str | None = None,
) -> DataFrame:
    """The planned run: mailable people of the three-year frame, allocation, draw, mailing list."""
    t = Tables(spark, source_dir)
    units = units_of(t, as_of, months, mailable_only=True)
    allocation = store_table(design.allocate(units, total), "survey_allocation")
    drawn = store_table(design.stratified_draw(units, allocation, seed), "survey_drawn")
    out = reliable_checkpoint(_mailing(t, units, drawn, as_of))
    write_csv(out, path or output_dir(spark, "mailing", f"survey_mailing_seed{seed}"))
    return out


def response_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return responses.response_rate(Tables(spark, source_dir).survey_responses)


def answer_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return responses.answer_distribution(Tables(spark, source_dir).survey_responses)


def nonresponse_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return responses.nonresponse_check(Tables(spark, source_dir).survey_responses)


def weighted_estimates(spark: SparkSession, source_dir: str, wave: int = 3) -> DataFrame:
    t = Tables(spark, source_dir)
    return responses.weighted_estimates(t.survey_responses, people.person_demographics(t.name_records), wave)


def response_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    return responses.response_correlations(Tables(spark, source_dir).survey_responses)


def raked_weights(spark: SparkSession, source_dir: str, as_of: dt.date = EXPORT_AS_OF) -> DataFrame:
    t = Tables(spark, source_dir)
    return responses.raked_weights(t.survey_responses, people.person_demographics(t.name_records), as_of)


def response_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    feats = responses.propensity_features(t.survey_responses, people.person_demographics(t.name_records), t.case_files)
    return responses.response_propensity_model(reliable_checkpoint(feats))


def propensity_adjusted_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    scores = reliable_checkpoint(response_propensity_model(spark, source_dir))
    return responses.propensity_adjusted_weights(t.survey_responses, scores)


def nonresponse_followup_draw(spark: SparkSession, source_dir: str, wave: int = 3, n: int = 50, seed: int = DEFAULT_SEED) -> DataFrame:
    return responses.nonresponse_followup_draw(Tables(spark, source_dir).survey_responses, wave, n, seed)
