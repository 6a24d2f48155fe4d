"""Survey comments made fit for analysts: what identifies the client or attorney goes."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewise.operators.cohort import FILE, PERSON
from casewise.operators.identity import LINK

MARK = "[redacted]"
NAME_PARTS = ("nam_first_name", "nam_middle_name", "nam_last_name")
CASE_VALUES = (FILE, "cas_docket", "cas_indictment", "cas_atty")


def identifying_values(names: DataFrame, cases: DataFrame) -> DataFrame:
    """Distinct (person_id, value): words of names, state ids, case numbers and attorney codes."""
    words = F.flatten(F.array(*(F.split(F.coalesce(c, F.lit("")), r"(?U)[\s-]+") for c in NAME_PARTS)))
    of_names = names.select(F.col(LINK).alias("person_id"), F.explode(F.concat(words, F.array("nam_nysid"))).alias("value"))
    of_cases = cases.select(F.col(PERSON).alias("person_id"), F.explode(F.array(*CASE_VALUES)).alias("value"))
    values = of_names.unionByName(of_cases).withColumn("value", F.trim("value"))
    return values.where(F.length("value") > 1).distinct()


def redact(text: str, values: list[str]) -> tuple[str, int]:
    """``text`` with a mark for each stretch that whole-word occurrences of ``values`` cover, and their number."""
    spans = []
    for value in values:
        pattern = rf"(?<![^\W_])(?=({re.escape(value)})(?![^\W_]))"
        spans += (found.span(1) for found in re.finditer(pattern, text, re.IGNORECASE))
    parts, end, stretches = [], 0, 0
    for start, stop in sorted(spans):
        if not stretches or start > end:
            parts += (text[end:start], MARK)
            stretches += 1
        end = max(end, stop)
    return "".join(parts) + text[end:], stretches


@F.pandas_udf(T.StructType().add("comment", "string").add("redactions", "integer"))
def _redacted(comments: pd.Series, values: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([redact(c, [] if v is None else list(v)) for c, v in zip(comments, values)], columns=["comment", "redactions"])


def redacted_comments(responses: DataFrame, names: DataFrame, cases: DataFrame) -> DataFrame:
    """Every comment with a mark in place of the client's names and numbers and the attorney's code.

    A value counts where no letter or digit touches it, in any case. Only values that a
    comment contains are gathered for it, however many cases its person has. Responses
    without a comment give no row.
    """
    comments = responses.where(F.col("comment").rlike(r"(?U)\S")).select("response_id", "wave", "person_id", "comment")
    known = identifying_values(names, cases).join(comments.select("person_id"), "person_id", "left_semi")
    contained = comments.join(known, "person_id").where(F.lower("comment").contains(F.lower("value")))
    values = contained.groupBy("response_id").agg(F.collect_set("value").alias("values"))
    rows = comments.join(values, "response_id", "left").withColumn("text", _redacted("comment", "values"))
    return rows.select("response_id", "wave", "text.comment", "text.redactions")
