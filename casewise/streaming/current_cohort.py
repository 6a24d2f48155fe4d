"""The eligible cases kept current from streamed rows, person by person.

The state holds, in buckets by key, the distinct case rows of every person, the outcomes and
attorneys of every case number, and the eligible cases of every person. New rows are folded
into the state of their own case numbers; then the rules run again for the persons who have
these cases, and their eligible cases replace the old ones. All folds give the same state
when rows arrive again, so a batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewise.config import DEFAULT_RULES, EligibilityRules
from casewise.operators import cohort
from casewise.operators.cohort import FILE, PERSON
from casewise.session import reliable_checkpoint, store_table
from casewise.sources.keyed import KeyedTable
from casewise.sources.tables import apply_load_rule, declared_schema

OWNER = "_owner"
FILE_STATE = (
    f"{FILE} string, _transferred boolean, _mental_health boolean, only_acd int, case_dismissed int, "
    "attorneys array<string>, owners array<string>"
)


def owner() -> Column:
    """The person of a case row; rows without a person stand alone by their case number."""
    return F.coalesce(F.concat(F.lit("person "), PERSON), F.concat(F.lit("case "), F.coalesce(FILE, F.lit(""))))


def fold_files(rows: DataFrame) -> DataFrame:
    """One row for each case number. Two attorneys are kept at most: more tell nothing new."""
    gathered = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name))))
    return rows.groupBy(FILE).agg(
        F.max("_transferred").alias("_transferred"),
        F.max("_mental_health").alias("_mental_health"),
        F.min("only_acd").alias("only_acd"),
        F.min("case_dismissed").alias("case_dismissed"),
        F.slice(gathered("attorneys"), 1, 2).alias("attorneys"),
        gathered("owners").alias("owners"),
    )


class CurrentCohort:
    """The state of the cohort under one folder."""

    def __init__(self, spark: SparkSession, root: str, rules: EligibilityRules = DEFAULT_RULES, n_buckets: int = 32):
        self.rules = rules
        case_schema = T.StructType([*declared_schema("case_files").fields, T.StructField(OWNER, T.StringType())])
        nothing = (spark.createDataFrame([], declared_schema(t)) for t in ("case_files", "dispositions", "case_events"))
        eligible_schema = cohort.eligible_cases(*nothing, rules).withColumn(OWNER, F.lit("")).schema
        self.cases = KeyedTable(spark, f"{root}/cases", case_schema, OWNER, n_buckets)
        self.files = KeyedTable(spark, f"{root}/files", T.StructType.fromDDL(FILE_STATE), FILE, n_buckets)
        self.eligible = KeyedTable(spark, f"{root}/eligible", eligible_schema, OWNER, n_buckets)

    def add(self, table: str, rows: DataFrame) -> DataFrame:
        """Take in rows of one table; returns the persons whose cases were judged again."""
        rows = apply_load_rule(rows)
        if table == "case_files":
            rows = reliable_checkpoint(rows.withColumn(OWNER, owner()).distinct())
            self.cases.update(rows, lambda now: now.unionByName(rows).distinct())
            news = rows.groupBy(FILE).agg(F.collect_set(OWNER).alias("owners"))
        elif table == "dispositions":
            news = cohort.file_outcomes(rows, self.rules)
        else:
            seen = rows.filter(F.col("evt_purpose").isin(*self.rules.appearance_purposes)).select("evt_file_number", "evt_attorney").distinct()
            news = seen.groupBy(F.col("evt_file_number").alias(FILE)).agg(F.slice(F.array_sort(F.collect_set("evt_attorney")), 1, 2).alias("attorneys"))
        news = reliable_checkpoint(news.where(F.col(FILE).isNotNull()))
        self.files.update(news, lambda now: fold_files(now.unionByName(news, allowMissingColumns=True)))
        if table == "case_files":
            touched = rows.select(OWNER)
        else:
            known = self.files.read(self.files.buckets_of(news)).join(news, FILE, "left_semi")
            touched = known.select(F.explode("owners").alias(OWNER))
        touched = reliable_checkpoint(touched.distinct())
        self.judge(touched)
        return touched

    def judge(self, persons: DataFrame) -> None:
        """Run the rules for these persons and replace their eligible cases."""
        cases = reliable_checkpoint(self.cases.read(self.cases.buckets_of(persons)).join(persons, OWNER, "left_semi").drop(OWNER))
        files = self.files.read(self.files.buckets_of(cases)).join(cases, FILE, "left_semi")
        single = files.where(F.size("attorneys") == 1).select(FILE)
        survivors = cohort.apply_rules(cases, files.drop("attorneys", "owners"), single, self.rules)
        found = cohort.project_eligible(survivors).distinct().withColumn(OWNER, owner())
        self.eligible.update(persons, lambda now: now.join(persons, OWNER, "left_anti").unionByName(found))


def run_incremental_cohort(
    streams: Mapping[str, DataFrame], root: str, rules: EligibilityRules = DEFAULT_RULES, table: str = "survey_cases"
) -> DataFrame:
    """Take in all rows that the streams have and store the eligible cases as ``table``.

    ``streams`` has case_files, dispositions and case_events, whose rows may arrive in any
    order. The cases that are there are taken in last, since rows of cases not yet known
    need no judging. A later run with the same ``root`` goes on where this one ended.
    """
    spark = next(iter(streams.values())).sparkSession
    state = CurrentCohort(spark, f"{root}/state", rules)
    for name in sorted(streams, key=lambda name: name == "case_files"):
        query = (
            streams[name].writeStream.option("checkpointLocation", f"{root}/_checkpoint_{name}")
            .foreachBatch(lambda batch, batch_id, name=name: state.add(name, batch) and None).trigger(availableNow=True).start()
        )
        query.awaitTermination()
    return store_table(state.eligible.read().drop(OWNER), table)
