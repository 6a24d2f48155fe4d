"""Per-case features for the frame and for analysis: appearances, prior cases, custody,
referrals, unfinished obligations, linkage of flagged clients, strata and repair counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.config import (
    ACD_CODES,
    APPEARANCE_PURPOSES,
    CONDITIONAL_DISCHARGE_TYPE,
    INCARCERATION_TYPES,
    INVESTIGATOR_PURPOSE,
    MENTAL_HEALTH_CODES,
    SENTENCE_DATE_FORMATS,
    SOCIAL_WORK_CODE,
)
from casewise.functions.dates import age_years, as_date_literal, parse_date
from casewise.functions.text import INDICTMENT_REWRITES, flag_when
from casewise.operators import cleaning, cohort

FILE = cohort.FILE
PERSON = cohort.PERSON


def appearance_features(eligible: DataFrame, case_events: DataFrame, purposes: tuple[str, ...] = APPEARANCE_PURPOSES) -> DataFrame:
    """Per eligible case: distinct appearance dates, disposed at first appearance, same-day case."""
    cases = eligible.groupBy(FILE).agg(
        F.max(
            F.when(
                F.col("case_open_date").isNotNull() & F.col("case_close_date").isNotNull(),
                flag_when(F.col("case_open_date") == F.col("case_close_date")),
            )
        ).alias("single_day_case")
    )
    events = (
        case_events.filter(F.col("evt_purpose").isin(*purposes))
        .select(F.col("evt_file_number").alias(FILE), parse_date("evt_event_date").alias("d"))
        .filter(F.col("d").isNotNull())
        .join(cases.select(FILE), FILE, "left_semi")
        .groupBy(FILE)
        .agg(F.count_distinct("d").alias("appearances"))
    )
    out = cases.join(events, FILE, "left").withColumn("appearances", F.coalesce("appearances", F.lit(0)).cast("bigint"))
    return out.select(
        FILE, "appearances", flag_when(F.col("appearances") == 1).alias("disposed_at_first"), "single_day_case"
    )


def prior_case_count(cases: DataFrame) -> DataFrame:
    """For every (case, person): cases of the same person opened strictly earlier.

    Units are counted per person and open date first, then a running sum runs over
    each person's distinct dates, so the window holds at most one row per calendar
    day however many cases a person has.
    """
    units = (
        cases.filter(F.col(PERSON).isNotNull())
        .groupBy(FILE, PERSON)
        .agg(F.min(parse_date("cas_open_date")).alias("case_open_date"))
        .filter(F.col("case_open_date").isNotNull())
    )
    per_day = units.groupBy(PERSON, "case_open_date").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(PERSON).orderBy("case_open_date").rowsBetween(Window.unboundedPreceding, -1)
    before = per_day.select(
        PERSON, "case_open_date", F.coalesce(F.sum("n").over(earlier), F.lit(0)).cast("bigint").alias("prior_cases")
    )
    return units.join(before, [PERSON, "case_open_date"]).select(
        FILE, PERSON, "case_open_date", "prior_cases", flag_when(F.col("prior_cases") == 0).alias("first_case")
    )


# Sentence length text: a number (or a range, whose upper end counts) and a unit.
SENTENCE_LENGTH_PATTERN = r"^(?:[0-9]+-)?0*([0-9]{1,5}) ?(DAYS?|MOS?|MONTHS?|YRS?|YEARS?)$"


def release_date(start: Column, length: Column) -> Column:
    """Start date plus the sentence length; NULL when either does not parse or the number has over five digits."""
    text = F.upper(F.trim(length))
    ok = text.rlike(SENTENCE_LENGTH_PATTERN)
    n = F.regexp_extract(text, SENTENCE_LENGTH_PATTERN, 1).cast("int")
    unit = F.substring(F.regexp_extract(text, SENTENCE_LENGTH_PATTERN, 2), 1, 1)
    end = (
        F.when(unit == "D", F.date_add(start, n))
        .when(unit == "M", F.add_months(start, n))
        .when(unit == "Y", F.add_months(start, n * 12))
    )
    return F.when(ok, end)


def incarceration_status(
    sentences: DataFrame, as_of: dt.date, types: tuple[str, ...] = INCARCERATION_TYPES, local_months: int = 12
) -> DataFrame:
    """Per sentenced case: custody kind, latest release date and custody on ``as_of``."""
    start = parse_date("snt_date", SENTENCE_DATE_FORMATS)
    jailed = F.col("snt_type").isin(*types)
    rows = sentences.select(
        F.col("snt_file_number"),
        F.when(jailed, release_date(start, F.col("snt_length"))).alias("release"),
        jailed.alias("jailed"),
        start.alias("start"),
    ).withColumn(
        "rank",
        F.when(~F.coalesce(F.col("jailed"), F.lit(False)), 0)
        .when(F.col("release").isNull(), 1)
        .when(F.col("release") > F.add_months("start", local_months), 3)
        .otherwise(2),
    )
    per_case = rows.groupBy("snt_file_number").agg(F.max("rank").alias("rank"), F.max("release").alias("release_date"))
    return per_case.select(
        "snt_file_number",
        F.element_at(F.array(F.lit("none"), F.lit("unknown"), F.lit("local"), F.lit("upstate")), F.col("rank") + 1).alias(
            "custody"
        ),
        "release_date",
        flag_when(F.col("release_date") > as_date_literal(as_of)).alias("in_custody"),
    )


def case_referrals(eligible: DataFrame, results: DataFrame, case_events: DataFrame) -> DataFrame:
    """Per eligible case: bail outcomes and social-work and investigation referrals."""
    files = eligible.select(FILE).distinct()
    code = F.col("res_code")
    by_result = (
        results.select(F.col("res_file_number").alias(FILE), "res_code")
        .join(files, FILE, "left_semi")
        .groupBy(FILE)
        .agg(
            F.max(flag_when(code == "BAIL SET")).alias("bail_set"),
            F.max(flag_when(code == "BAIL POSTED")).alias("bail_posted"),
            F.max(flag_when(code == "ROR")).alias("released_ror"),
            F.max(flag_when(code == "REMAND")).alias("remanded"),
            F.max(flag_when(code == SOCIAL_WORK_CODE)).alias("social_work_referral"),
            F.max(flag_when(code.isin("INV REQUESTED", "INV ASSIGNED"))).alias("inv_result"),
        )
    )
    by_event = (
        case_events.filter(F.col("evt_purpose") == INVESTIGATOR_PURPOSE)
        .select(F.col("evt_file_number").alias(FILE))
        .join(files, FILE, "left_semi")
        .distinct()
        .withColumn("inv_event", F.lit(1))
    )
    out = files.join(by_result, FILE, "left").join(by_event, FILE, "left")
    flags = ["bail_set", "bail_posted", "released_ror", "remanded", "social_work_referral"]
    return out.select(
        FILE,
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in flags],
        flag_when((F.col("inv_result") == 1) | (F.col("inv_event") == 1)).alias("investigation_referral"),
    )


def unfinished_obligations(
    dispositions: DataFrame,
    sentences: DataFrame,
    as_of: dt.date,
    acd_months: int = 6,
    discharge_months: int = 12,
    acd_codes: tuple[str, ...] = ACD_CODES,
) -> DataFrame:
    """File numbers with an ACD or conditional discharge still running on ``as_of`` (or undated)."""
    limit = as_date_literal(as_of)
    acd_date = parse_date("dsp_date")
    acd = dispositions.filter(F.col("dsp_action").isin(*acd_codes)).filter(
        acd_date.isNull() | (F.add_months(acd_date, acd_months) > limit)
    ).select(F.col("dsp_file_number").alias(FILE))
    snt_date = parse_date("snt_date", SENTENCE_DATE_FORMATS)
    cd = sentences.filter(F.col("snt_type") == CONDITIONAL_DISCHARGE_TYPE).filter(
        snt_date.isNull() | (F.add_months(snt_date, discharge_months) > limit)
    ).select(F.col("snt_file_number").alias(FILE))
    return acd.unionByName(cd).distinct()


def fully_closed_cases(eligible: DataFrame, dispositions: DataFrame, sentences: DataFrame, as_of: dt.date, **terms) -> DataFrame:
    """Eligible cases with no unfinished obligation on ``as_of``."""
    return eligible.join(unfinished_obligations(dispositions, sentences, as_of, **terms), FILE, "left_anti")


def flagged_keys(cases: DataFrame, dispositions: DataFrame, key: str, codes: tuple[str, ...] = MENTAL_HEALTH_CODES) -> DataFrame:
    """Distinct non-NULL ``key`` values of cases with a mental-health outcome."""
    files = cohort.files_with_actions(dispositions, codes)
    return cases.select(FILE, key).filter(F.col(key).isNotNull()).join(files, FILE, "left_semi").select(key).distinct()


def cases_of_flagged(cases: DataFrame, dispositions: DataFrame, key: str = PERSON) -> DataFrame:
    """Every case sharing ``key`` (person or client record) with a flagged case."""
    if key not in ("cas_aliasid", "cas_clientid"):
        raise ValueError(f"key must be cas_aliasid or cas_clientid, not {key}")
    ids = cases.select(FILE, "cas_clientid", PERSON).distinct()
    return ids.join(flagged_keys(cases, dispositions, key), key, "left_semi").select(
        F.lit(key).alias("key_used"), FILE, "cas_clientid", PERSON
    )


def compare_linkage(cases: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Cases of flagged clients, marked by which linkage (person, client record) catches them."""
    ids = cases.select("cas_clientid", PERSON, FILE).distinct()
    by_person = flagged_keys(cases, dispositions, PERSON).withColumn("alias_set", F.lit(1))
    by_client = flagged_keys(cases, dispositions, "cas_clientid").withColumn("client_set", F.lit(1))
    out = ids.join(by_person, PERSON, "left").join(by_client, "cas_clientid", "left")
    return out.filter(F.col("alias_set").isNotNull() | F.col("client_set").isNotNull()).select(
        "cas_clientid",
        PERSON,
        FILE,
        F.coalesce("alias_set", F.lit(0)).cast("int").alias("alias_set"),
        F.coalesce("client_set", F.lit(0)).cast("int").alias("client_set"),
    )


AGE_EDGES: tuple[int, ...] = (18, 25, 35, 50)


def age_group(age: Column, edges: Sequence[int] = AGE_EDGES) -> Column:
    """'<18', '18-24', '25-34', '35-49', '50+' for the default edges; NULL age gives NULL."""
    out = F.when(age < edges[0], F.lit(f"<{edges[0]}"))
    for lo, hi in zip(edges, edges[1:]):
        out = out.when(age < hi, F.lit(f"{lo}-{hi - 1}"))
    return out.when(age.isNotNull(), F.lit(f"{edges[-1]}+"))


def demographic_strata(clean: DataFrame, edges: Sequence[int] = AGE_EDGES) -> DataFrame:
    """Per cleaned-frame row: age, age group, female and felony-indictment indicators."""
    age = age_years("dob", "case_open_date")
    gender = F.col("gender")
    return clean.select(
        "person_id",
        "case_id",
        "sw_assign_date",
        "inv_assign_date",
        age.alias("age"),
        age_group(age, edges).alias("age_group"),
        F.when(gender.isNotNull(), flag_when(gender == "F")).alias("female"),
        flag_when((F.col("case_type") == "FELONY") & F.col("indicted")).alias("felony_indictment"),
        "went_to_trial",
    )


REPAIR_MEASURES: tuple[str, ...] = (
    "frame_rows",
    "out_of_county",
    "no_identifier",
    "moved_to_indictment",
    "moved_to_docket",
    "indictment_cleared",
    "swapped",
    "rewritten",
    "emptied",
    "kept_rows",
)


def identifier_repair_report(frame: DataFrame) -> DataFrame:
    """How many frame rows each cleaning step dropped, moved, swapped or rewrote."""
    d, i = F.col("docket_number"), F.col("indictment_number")
    local = cleaning.is_local_docket(d)
    has_id = d.isNotNull() | i.isNotNull()
    kept = local & has_id
    a, b = cleaning.misfiled_indictment(d), cleaning.misfiled_docket(i)
    moved = F.when(a, d).when(b, F.lit(None)).otherwise(i)
    replaced = moved
    for pattern, replacement in INDICTMENT_REWRITES:
        replaced = F.regexp_replace(replaced, pattern, replacement)
    taken = b & (d.isNull() | a)
    conditions = {
        "frame_rows": F.lit(True),
        "out_of_county": ~local,
        "no_identifier": local & ~has_id,
        "moved_to_indictment": kept & a & ~b,
        "moved_to_docket": kept & b & ~a & taken,
        "indictment_cleared": kept & b & ~taken,
        "swapped": kept & a & b,
        "rewritten": kept & moved.isNotNull() & (replaced != moved) & (replaced != ""),
        "emptied": kept & moved.isNotNull() & (replaced == ""),
        "kept_rows": kept,
    }
    counts = frame.select("docket_number", "indictment_number").agg(
        *[F.count(F.when(c, 1)).alias(name) for name, c in conditions.items()]
    )
    return counts.select(
        F.inline(
            F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("bigint").alias("rows")) for n in REPAIR_MEASURES])
        )
    )
