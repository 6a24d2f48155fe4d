"""The sampling frame: eligible people with their eligible cases and case services.

The frame's grain is case x social-work date x investigator date: services are not
aggregated, so a case with two social-work dates and three investigator dates gives
six rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.config import (
    CONDITIONAL_DISCHARGE_TYPE,
    INCARCERATION_TYPES,
    INVESTIGATOR_PURPOSE,
    SOCIAL_WORK_CODE,
    TIME_SERVED_TYPE,
)
from casewise.functions.text import flag_when, full_name
from casewise.operators.people import records_of_people

FRAME_COLUMNS: tuple[str, ...] = (
    "client_names", "person_id", "dob", "language", "race", "gender", "ethnicity",
    "non_citizen", "case_id", "docket_number", "indictment_number", "assigned_attorney",
    "case_open_date", "case_close_date", "case_type", "top_charge", "top_charge_desc",
    "top_charge_type", "final_charge", "final_charge_desc", "final_charge_type", "only_acd",
    "case_dismissed", "sentenced_to_incarceration", "time_served", "conditional_discharge",
    "sw_assigned", "sw_assign_date", "investigator_assigned", "inv_assign_date",
)


def alias_names(names: DataFrame) -> DataFrame:
    """Sorted distinct full names per person."""
    return names.groupBy(F.col("nam_alias_link").alias("person_id")).agg(
        F.array_sort(F.collect_set(full_name("nam_first_name", "nam_last_name"))).alias("client_names")
    )


def sentence_flags(sentences: DataFrame) -> DataFrame:
    """Per case: any incarceration, time served or conditional discharge sentence."""
    t = F.col("snt_type")
    return sentences.groupBy(F.col("snt_file_number").alias("case_id")).agg(
        F.max(flag_when(t.isin(*INCARCERATION_TYPES))).alias("sentenced_to_incarceration"),
        F.max(flag_when(t == TIME_SERVED_TYPE)).alias("time_served"),
        F.max(flag_when(t == CONDITIONAL_DISCHARGE_TYPE)).alias("conditional_discharge"),
    )


def social_work_assignments(results: DataFrame) -> DataFrame:
    """One row per case and distinct social-work assignment date (NULL included)."""
    return (
        results.filter(F.col("res_code") == SOCIAL_WORK_CODE)
        .select(F.col("res_file_number").alias("case_id"), F.col("res_date").alias("sw_assign_date"))
        .distinct()
        .withColumn("sw_assigned", F.lit(1))
    )


def investigator_assignments(case_events: DataFrame) -> DataFrame:
    """One row per case and distinct investigator assignment date (NULL included)."""
    return (
        case_events.filter(F.col("evt_purpose") == INVESTIGATOR_PURPOSE)
        .select(F.col("evt_file_number").alias("case_id"), F.col("evt_event_date").alias("inv_assign_date"))
        .distinct()
        .withColumn("investigator_assigned", F.lit(1))
    )


def sampling_frame(
    people: DataFrame,
    eligible_cases: DataFrame,
    names: DataFrame,
    results: DataFrame,
    case_events: DataFrame,
    sentences: DataFrame,
) -> DataFrame:
    """Each eligible person x their eligible cases x social-work date x investigator date."""
    cohort_names = alias_names(records_of_people(names, people))
    cases = eligible_cases.withColumnRenamed("cas_file_number", "case_id").withColumnRenamed(
        "cas_aliasid", "person_id"
    ).drop("cas_clientid")
    # Semi-join the sentences to cohort cases before the per-case aggregation.
    cohort_sentences = sentences.join(
        cases.select(F.col("case_id").alias("snt_file_number")), "snt_file_number", "left_semi"
    )
    frame = (
        people.join(cohort_names, "person_id")
        .join(cases, "person_id")
        .join(sentence_flags(cohort_sentences), "case_id", "left")
        .join(social_work_assignments(results), "case_id", "left")
        .join(investigator_assignments(case_events), "case_id", "left")
    )
    return frame.select(*FRAME_COLUMNS).distinct()
