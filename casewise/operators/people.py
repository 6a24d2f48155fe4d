"""Collapse of name records into one demographic row per person.

A person is the alias group named by ``nam_alias_link``. All of a person's name
records count, including aliases that have no case of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.config import DATE_FORMATS, DEFAULT_LANGUAGE, DEFAULT_RULES, EligibilityRules
from casewise.functions.dates import as_date_literal, parse_date
from casewise.functions.text import sorted_set

LINK = "nam_alias_link"


def non_citizen_flag(citizenship: str = "nam_citizenship"):
    """1 for N or U, 0 for Y or NULL, NULL for anything else; the maximum over aliases."""
    c = F.col(citizenship)
    return F.max(F.when(c.isin("N", "U"), 1).when(c.isNull() | (c == "Y"), 0))


def person_demographics(
    names: DataFrame,
    default_language: str = DEFAULT_LANGUAGE,
    formats: tuple[str, ...] = DATE_FORMATS,
) -> DataFrame:
    """One row per person: latest birth date, sorted code sets, citizenship, record count."""
    return names.groupBy(F.col(LINK).alias("person_id")).agg(
        F.max(parse_date("nam_dob", formats)).alias("dob"),
        F.array_sort(F.collect_set(F.coalesce(F.col("nam_interpreter"), F.lit(default_language)))).alias("language"),
        sorted_set("nam_race").alias("race"),
        sorted_set("nam_gender").alias("gender"),
        sorted_set("nam_ethnicity").alias("ethnicity"),
        non_citizen_flag().alias("non_citizen"),
        F.count_distinct("nam_nameid").alias("records"),
    )


def records_of_people(names: DataFrame, persons: DataFrame, person_col: str = "person_id") -> DataFrame:
    """All name records of the given persons (one hop through the alias link)."""
    return names.join(persons.select(F.col(person_col).alias(LINK)), LINK, "left_semi")


def speaks_any(people: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """Keep a person if any alias needs one of ``languages`` (or none)."""
    return people.filter(F.arrays_overlap("language", F.array(*[F.lit(x) for x in languages])))


def older_than(people: DataFrame, as_of: dt.date, years: int = 18) -> DataFrame:
    """Strictly older than ``years`` calendar years on ``as_of``; unknown birth date is dropped."""
    return people.filter(F.add_months("dob", 12 * years) < as_date_literal(as_of))


def eligible_persons(eligible_cases: DataFrame) -> DataFrame:
    return (
        eligible_cases.select(F.col("cas_aliasid").alias("person_id"))
        .filter(F.col("person_id").isNotNull())
        .distinct()
    )


def eligible_people(
    names: DataFrame, eligible_cases: DataFrame, rules: EligibilityRules = DEFAULT_RULES
) -> DataFrame:
    """Adults with an eligible case who need no interpreter other than the survey languages."""
    records = records_of_people(names, eligible_persons(eligible_cases))
    people = person_demographics(records, rules.default_language).drop("records")
    return older_than(speaks_any(people, rules.languages), rules.as_of, rules.adult_years)
