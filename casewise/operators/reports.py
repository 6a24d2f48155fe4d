"""Reports over the cohort: the eligibility funnel, exclusion reasons, windows, flows.

Each report is one or two aggregations over the rule-annotated case rows, with
conditional counts standing in for separate scans per window or per step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.config import DEFAULT_RULES, EligibilityRules
from casewise.functions.dates import as_date_literal, duration_days, parse_date
from casewise.functions.text import flag_when, normalize_indictment
from casewise.operators import cleaning, cohort, people, rules

FILE = cohort.FILE
PERSON = cohort.PERSON

FUNNEL_STEPS: tuple[str, ...] = (
    "all",
    "closed_in_window",
    "no_open_case",
    "not_transferred",
    "single_attorney",
    "never_flagged",
    "language",
    "adult",
    "people",
    "spanish_only",
)


def rows_of(columns: Sequence[Column]) -> Column:
    """Explode an array of structs into rows (for turning one wide row into many)."""
    return F.inline(F.array(*columns))


def with_person_demographics(
    eligible: DataFrame, names: DataFrame, rules_: EligibilityRules = DEFAULT_RULES
) -> DataFrame:
    """Eligible-case rows with their person's ``dob``, ``language`` and ``speaks`` (language rule)."""
    persons = cohort_persons(eligible)
    demo = people.person_demographics(people.records_of_people(names, persons), rules_.default_language).select(
        F.col("person_id").alias(PERSON), "dob", "language"
    )
    survey_languages = F.array(*[F.lit(x) for x in rules_.languages])
    return eligible.join(demo, PERSON, "left").withColumn(
        "speaks", F.coalesce(F.arrays_overlap("language", survey_languages), F.lit(False))
    )


def cohort_persons(eligible: DataFrame) -> DataFrame:
    return eligible.select(F.col(PERSON).alias("person_id")).filter(F.col("person_id").isNotNull()).distinct()


def adult_on(as_of: dt.date, years: int) -> Column:
    return F.coalesce(F.add_months("dob", 12 * years) < as_date_literal(as_of), F.lit(False))


def in_window(as_of: dt.date, months: int, column: str = "case_close_date") -> Column:
    return rules.window_contains(F.col(column), as_of, months)


def eligibility_funnel(
    annotated: DataFrame,
    eligible: DataFrame,
    names: DataFrame,
    as_of: dt.date,
    windows: Sequence[int],
    rules_: EligibilityRules = DEFAULT_RULES,
) -> DataFrame:
    """Cases left after each rule in turn, then the person rules, per window."""
    case_steps = []
    for m in windows:
        cond = [
            F.lit(True),
            (F.col("cas_case_status") == "C") & rules.window_contains(F.col("_close"), as_of, m),
            ~F.col("_open_client"),
            ~F.col("_transferred"),
            ~F.col("_multi_attorney"),
        ]
        acc = F.lit(True)
        for k, c in enumerate(cond, start=1):
            acc = acc & c
            case_steps.append((m, k, F.count(F.when(acc, 1))))
    first = annotated.agg(*[c.alias(f"c_{m}_{k}") for m, k, c in case_steps])
    first_rows = first.select(
        rows_of(
            [
                F.struct(
                    F.lit(m).alias("months"), F.lit(k).alias("step_no"),
                    F.lit(FUNNEL_STEPS[k - 1]).alias("step"), F.col(f"c_{m}_{k}").cast("bigint").alias("count"),
                )
                for m, k, _ in case_steps
            ]
        )
    )

    rows = with_person_demographics(eligible, names, rules_)
    adult = adult_on(as_of, rules_.adult_years)
    spanish = F.coalesce(F.col("language") == F.array(F.lit("SPANISH")), F.lit(False))
    person_steps = []
    for m in windows:
        win = in_window(as_of, m)
        person_steps += [
            (m, 6, F.count(F.when(win, 1))),
            (m, 7, F.count(F.when(win & F.col("speaks"), 1))),
            (m, 8, F.count(F.when(win & F.col("speaks") & adult, 1))),
            (m, 9, F.count_distinct(F.when(win & F.col("speaks") & adult, F.col(PERSON)))),
            (m, 10, F.count(F.when(win & F.col("speaks") & adult & spanish, 1))),
        ]
    second = rows.agg(*[c.alias(f"c_{m}_{k}") for m, k, c in person_steps])
    second_rows = second.select(
        rows_of(
            [
                F.struct(
                    F.lit(m).alias("months"), F.lit(k).alias("step_no"),
                    F.lit(FUNNEL_STEPS[k - 1]).alias("step"), F.col(f"c_{m}_{k}").cast("bigint").alias("count"),
                )
                for m, k, _ in person_steps
            ]
        )
    )
    return first_rows.unionByName(second_rows)


def exclusion_reasons(annotated: DataFrame, as_of: dt.date, months: int) -> DataFrame:
    """Every distinct case row with the first rule that excludes it, or 'eligible'."""
    return annotated.select(
        FILE, PERSON, "cas_case_status", "cas_closed_date", rules.exclusion_reason(as_of, months).alias("reason")
    )


def eligibility_by_window(
    eligible: DataFrame,
    names: DataFrame,
    dates: Sequence[dt.date],
    windows: Sequence[int],
    rules_: EligibilityRules = DEFAULT_RULES,
) -> DataFrame:
    """Eligible cases and people for every reference date and window length."""
    pairs = [(d, m) for d in dates for m in windows]
    case_counts = eligible.agg(
        *[F.count(F.when(in_window(d, m), 1)).alias(f"p{i}") for i, (d, m) in enumerate(pairs)]
    )
    rows = with_person_demographics(eligible, names, rules_).filter(F.col("speaks"))
    per_person = rows.groupBy(PERSON, "dob").agg(
        *[F.max(flag_when(in_window(d, m))).alias(f"p{i}") for i, (d, m) in enumerate(pairs)]
    )
    person_counts = per_person.agg(
        *[
            F.sum(F.when(adult_on(d, rules_.adult_years), F.col(f"p{i}")).otherwise(0)).alias(f"p{i}")
            for i, (d, m) in enumerate(pairs)
        ]
    )

    def long(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            rows_of(
                [
                    F.struct(
                        F.lit(d).alias("as_of"), F.lit(m).alias("months"),
                        F.coalesce(F.col(f"p{i}"), F.lit(0)).cast("bigint").alias(name),
                    )
                    for i, (d, m) in enumerate(pairs)
                ]
            )
        )

    return long(case_counts, "cases").join(long(person_counts, "people"), ["as_of", "months"])


def monthly_closures(cases: DataFrame) -> DataFrame:
    """Closed cases per closing month and case type, with mean duration in days."""
    rows = cases.distinct().select(
        FILE,
        F.col("cas_case_detail").alias("case_type"),
        parse_date("cas_open_date").alias("open_d"),
        parse_date("cas_closed_date").alias("close_d"),
        F.col("cas_case_status"),
    ).filter((F.col("cas_case_status") == "C") & F.col("close_d").isNotNull())
    return rows.groupBy(F.trunc("close_d", "month").alias("month"), "case_type").agg(
        F.count_distinct(FILE).alias("cases"),
        F.avg(duration_days("open_d", "close_d")).cast("double").alias("mean_days"),
    )


def file_action_flags(dispositions: DataFrame, rules_: EligibilityRules = DEFAULT_RULES) -> DataFrame:
    """Per file number with dispositions: transfer, mental-health, any-action and outcome flags."""
    action = F.col("dsp_action")
    has = action.isNotNull()
    return dispositions.groupBy(F.col("dsp_file_number").alias(FILE)).agg(
        F.max(flag_when(action.isin(*rules_.transfer_codes))).alias("transferred"),
        F.max(flag_when(action.isin(*rules_.mental_health_codes))).alias("mental_health"),
        F.max(flag_when(has)).alias("has_action"),
        F.min(F.when(has, flag_when(action.isin(*rules_.acd_codes)))).alias("only_acd"),
        F.min(F.when(has, flag_when(action.startswith("DIS")))).alias("case_dismissed"),
    )


def person_case_history(cases: DataFrame, dispositions: DataFrame, rules_: EligibilityRules = DEFAULT_RULES) -> DataFrame:
    """Per person: cases, open cases, first open and last close dates, flags, client records."""
    status = F.col("cas_case_status")
    per_file = (
        cases.filter(F.col(PERSON).isNotNull())
        .groupBy(PERSON, FILE)
        .agg(
            F.max(flag_when(status.isNotNull() & (status != "C"))).alias("is_open"),
            F.min(parse_date("cas_open_date")).alias("first_open"),
            F.max(parse_date("cas_closed_date")).alias("last_close"),
        )
    )
    flags = file_action_flags(dispositions, rules_).select(FILE, "transferred", "mental_health")
    by_person = per_file.join(flags, FILE, "left").groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("cases"),
        F.sum("is_open").cast("bigint").alias("open_cases"),
        F.min("first_open").alias("first_open"),
        F.max("last_close").alias("last_close"),
        F.coalesce(F.max("mental_health"), F.lit(0)).cast("int").alias("flagged"),
        F.sum(F.coalesce(F.col("transferred"), F.lit(0))).cast("bigint").alias("transferred_cases"),
    )
    clients = (
        cases.filter(F.col(PERSON).isNotNull())
        .groupBy(PERSON)
        .agg(F.count_distinct("cas_clientid").alias("client_records"))
    )
    return by_person.join(clients, PERSON).select(
        PERSON, "cases", "open_cases", "first_open", "last_close", "flagged", "transferred_cases", "client_records"
    )


def attorney_caseload(cases: DataFrame, eligible: DataFrame) -> DataFrame:
    """Cases, closed cases and eligible cases per attorney code; share = eligible / closed."""
    counts = (
        cases.filter(F.col("cas_atty").isNotNull())
        .groupBy(F.col("cas_atty").alias("attorney"))
        .agg(
            F.count_distinct(FILE).alias("cases"),
            F.count_distinct(F.when(F.col("cas_case_status") == "C", F.col(FILE))).alias("closed"),
        )
    )
    elig = (
        eligible.filter(F.col("assigned_attorney").isNotNull())
        .groupBy(F.col("assigned_attorney").alias("attorney"))
        .agg(F.count_distinct(FILE).alias("eligible"))
    )
    return counts.join(elig, "attorney", "left").select(
        "attorney",
        "cases",
        "closed",
        F.coalesce(F.col("eligible"), F.lit(0)).cast("bigint").alias("eligible"),
        F.when(F.col("closed") > 0, F.coalesce(F.col("eligible"), F.lit(0)) / F.col("closed"))
        .cast("double")
        .alias("share"),
    )


def sentence_outcomes_by_type(cases: DataFrame, sentences: DataFrame) -> DataFrame:
    """Per case type and sentence type: sentenced cases, and their share of the type's sentenced cases."""
    types = cases.select(FILE, F.col("cas_case_detail").alias("case_type")).distinct()
    sentenced = sentences.select(F.col("snt_file_number").alias(FILE), "snt_type").distinct()
    joined = types.join(sentenced, FILE)
    per_type = joined.groupBy(F.col("case_type").alias("_type")).agg(F.count_distinct(FILE).alias("sentenced"))
    per_pair = joined.groupBy("case_type", "snt_type").agg(F.count(F.lit(1)).alias("cases"))
    return per_pair.join(per_type, F.col("case_type").eqNullSafe(F.col("_type"))).select(
        "case_type", "snt_type", "cases", (F.col("cases") / F.col("sentenced")).cast("double").alias("share")
    )


def disposition_outcome_mix(
    cases: DataFrame, dispositions: DataFrame, rules_: EligibilityRules = DEFAULT_RULES
) -> DataFrame:
    """Per case type: closed cases and how many ended in each outcome."""
    closed = cases.filter(F.col("cas_case_status") == "C").select(
        FILE, F.col("cas_case_detail").alias("case_type")
    ).distinct()
    flags = file_action_flags(dispositions, rules_)
    return closed.join(flags, FILE, "left").groupBy("case_type").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count(F.when(F.col("only_acd") == 1, 1)).alias("only_acd_cases"),
        F.count(F.when(F.col("case_dismissed") == 1, 1)).alias("dismissed_cases"),
        F.count(F.when(F.coalesce(F.col("has_action"), F.lit(0)) == 0, 1)).alias("no_outcome"),
        F.count(F.when(F.col("transferred") == 1, 1)).alias("transferred"),
        F.count(F.when(F.col("mental_health") == 1, 1)).alias("mental_health"),
    )


def rolling_snapshots(
    eligible: DataFrame,
    names: DataFrame,
    dates: Sequence[dt.date],
    months: int,
    rules_: EligibilityRules = DEFAULT_RULES,
) -> DataFrame:
    """Eligible cases and people at each date, and file numbers entering and leaving the pool.

    One pass flags, per file number, the dates at which it is eligible; entering and
    leaving are then conditional counts over consecutive flags.
    """
    per_file = eligible.groupBy(FILE).agg(
        *[F.max(flag_when(in_window(d, months))).alias(f"f{i}") for i, d in enumerate(dates)]
    )
    moves = per_file.agg(
        *[
            F.sum(F.when((F.col(f"f{i}") == 1) & (F.col(f"f{i - 1}") == 0), 1).otherwise(0)).alias(f"in{i}")
            for i in range(1, len(dates))
        ],
        *[
            F.sum(F.when((F.col(f"f{i}") == 0) & (F.col(f"f{i - 1}") == 1), 1).otherwise(0)).alias(f"out{i}")
            for i in range(1, len(dates))
        ],
    )
    counts = eligibility_by_window(eligible, names, dates, [months], rules_)

    def long(df: DataFrame) -> DataFrame:
        return df.select(
            rows_of(
                [
                    F.struct(
                        F.lit(d).alias("as_of"),
                        (F.coalesce(f"in{i}", F.lit(0)) if i else F.lit(None)).cast("bigint").alias("entered"),
                        (F.coalesce(f"out{i}", F.lit(0)) if i else F.lit(None)).cast("bigint").alias("left"),
                    )
                    for i, d in enumerate(dates)
                ]
            )
        )

    return counts.join(long(moves), "as_of").select("as_of", "cases", "people", "entered", "left")


def audit_against_labels(results: DataFrame, labels: DataFrame, level: str) -> DataFrame:
    """False positives and negatives of ``results`` (column ``id``) against ``labels`` (id, label)."""
    found = results.select("id").filter(F.col("id").isNotNull()).distinct().withColumn("_in", F.lit(True))
    lab = labels.filter(F.col("id").isNotNull() & F.col("label").isNotNull()).select(
        "id", F.lower(F.col("label")).alias("label")
    ).distinct()
    joined = lab.join(found, "id", "left")
    kind = (
        F.when(F.col("label").startswith("no") & F.col("_in").isNotNull(), F.lit("false positive"))
        .when(F.col("label").startswith("yes") & F.col("_in").isNull(), F.lit("false negative"))
    )
    return joined.select(F.lit(level).alias("level"), "id", kind.alias("kind")).filter(F.col("kind").isNotNull()).distinct()


INTAKE_DESK = "HXRA"
PLEA_ACTION = "PLEA"


def attorney_outcome_mix(cases: DataFrame, dispositions: DataFrame, trials: DataFrame) -> DataFrame:
    """How each attorney's closed cases ended, the first that applies of trial, ACD, dismissal, plea and other.

    A case counts once for each attorney it was closed under.
    """
    closed = cases.filter(cohort.is_closed() & F.col("cas_atty").isNotNull()).select(
        F.col("cas_atty").alias("attorney"),
        FILE,
        F.col("cas_docket").alias("docket_number"),
        F.col("cas_indictment").alias("indictment_number"),
    )
    repaired = cleaning.move_misfiled_identifiers(closed)
    repaired = repaired.withColumn("indictment_number", normalize_indictment("indictment_number"))
    tried = cleaning.with_trial_flag(repaired, trials).groupBy("attorney", FILE).agg(F.max("went_to_trial").alias("tried"))
    pleas = cohort.files_with_actions(dispositions, (PLEA_ACTION,)).withColumn("plea", F.lit(1))
    outcome = (
        F.when(F.col("tried") == 1, "trial")
        .when(F.col("only_acd") == 1, "acd")
        .when(F.col("case_dismissed") == 1, "dismissed")
        .when(F.col("plea") == 1, "plea")
        .otherwise("other")
    )
    ended = tried.join(cohort.file_outcomes(dispositions), FILE, "left").join(pleas, FILE, "left")
    counts = ended.groupBy("attorney", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("cases"))
    total = F.sum("cases").over(Window.partitionBy("attorney"))
    return counts.select(
        "attorney", "outcome", (F.col("attorney") == INTAKE_DESK).alias("intake_desk"), "cases", (F.col("cases") / total).alias("share")
    )
