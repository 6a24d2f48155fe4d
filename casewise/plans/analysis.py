"""Jobs over the returned surveys of an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewise.operators import people, survey_analysis
from casewise.plans.survey import DEFAULT_SEED
from casewise.session import reliable_checkpoint, store_table
from casewise.sources.tables import Tables


def survey_analysis_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """The analysts' file: answers of each mailed person beside the case they were asked about."""
    t = Tables(spark, source_dir)
    return survey_analysis.survey_analysis_file(
        t.survey_responses, people.person_demographics(t.name_records), t.case_files, t.dispositions, t.sentences, t.case_events, t.case_results, t.trial_list
    )


def survey_wave_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where non-response changes the make-up of a wave."""
    return survey_analysis.survey_wave_balance(survey_analysis_file(spark, source_dir))


def response_by_case_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the response rate falls with the time since the case closed."""
    return survey_analysis.response_by_case_age(survey_analysis_file(spark, source_dir))


def experience_answer_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """How strongly answers go with outcome, court contact and referrals."""
    return survey_analysis.experience_answer_correlations(survey_analysis_file(spark, source_dir))


def survey_results_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rates and verdicts, then estimates and bias checks of the waves that may be analysed."""
    t = Tables(spark, source_dir)
    return survey_analysis.survey_results(t.survey_responses, people.person_demographics(t.name_records))


def survey_estimates_with_error(
    spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED, weights_table: str = "survey_replicate_weights"
) -> DataFrame:
    """Estimates of every wave with their sampling error; replicate weights go to ``weights_table``."""
    t = Tables(spark, source_dir)
    respondents = survey_analysis.weighted_respondents(t.survey_responses, people.person_demographics(t.name_records))
    respondents = reliable_checkpoint(respondents)
    store_table(survey_analysis.replicate_weights(respondents, seed), weights_table)
    return survey_analysis.estimates_with_error(t.survey_responses, respondents)
