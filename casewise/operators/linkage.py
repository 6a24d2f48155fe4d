"""One human being under several ids: joined groups of person ids, and linkage of misspelt records.

Exclusions follow the person id, so a client who was entered twice can slip through. These
operators join ids that share a name record or a state id, and find records of one person by
their content where no id connects them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.config import DEFAULT_LANGUAGE, MENTAL_HEALTH_CODES
from casewise.functions.dates import parse_date
from casewise.functions.text import flag_when
from casewise.operators.identity import LINK, NAME_ID
from casewise.session import reliable_checkpoint


def joined_groups(links: DataFrame) -> DataFrame:
    """Rows (id, group_id) for every id of ``links`` (a, b); the group is the smallest id reachable.

    Every round hands each id's smallest neighbour to all its other neighbours, so that a
    group shrinks to a star around its smallest id in few rounds, long chains included.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).distinct()
    edges, seen = reliable_checkpoint(edges), None
    while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "to"))).first()) != seen:
        seen = state
        for larger_only in (True, False):
            around = edges.unionByName(edges.select(F.col("to").alias("id"), F.col("id").alias("to"))) if larger_only else edges
            least = around.groupBy("id").agg(F.least("id", F.min("to")).alias("least"))
            moved = around.join(least, "id")
            moved = moved.where("to > id") if larger_only else moved.unionByName(least.select("id", F.col("id").alias("to"), "least"))
            edges = moved.select(F.col("to").alias("id"), F.col("least").alias("to")).where("id <> to").distinct()
        edges = reliable_checkpoint(edges)
    return edges.select("id", F.col("to").alias("group_id")).unionByName(edges.select(F.col("to").alias("id"), F.col("to").alias("group_id")).distinct())


def hidden_exclusions(people: DataFrame, names: DataFrame, cases: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Eligible people with further person ids, and what their cases under all of these ids say.

    Ids belong together if a name record links one to the other or if their records share a
    state id. ``open_case`` and ``mental_health`` are 1 if any case of the group is not
    closed, or ended with a mental-health outcome. People with one id give no row.
    """
    records = names.select(NAME_ID, LINK, "nam_nysid").where(F.col(LINK).isNotNull()).distinct()
    state_ids = records.where("nam_nysid is not null").select("nam_nysid", F.col(LINK).alias("a")).distinct()
    first_ids = state_ids.groupBy("nam_nysid").agg(F.min("a").alias("b"))
    links = records.select(F.col(NAME_ID).alias("a"), F.col(LINK).alias("b")).unionByName(state_ids.join(first_ids, "nam_nysid").select("a", "b"))
    groups = joined_groups(links).withColumnRenamed("group_id", "joined")

    person_ids = records.select(F.col(LINK).alias("id")).union(cases.select("cas_aliasid").where("cas_aliasid is not null")).distinct()
    members = groups.join(person_ids, "id", "left_semi")
    concerned = members.join(people.select(F.col("person_id").alias("id")), "id", "left_semi").select("joined").distinct()
    members = reliable_checkpoint(members.join(concerned, "joined", "left_semi"))
    sizes = members.groupBy("joined").agg(F.min("id").alias("group_id"), F.count("*").alias("person_ids")).where("person_ids > 1")

    outcomes = dispositions.where(F.col("dsp_action").isin(*MENTAL_HEALTH_CODES)).select(F.col("dsp_file_number").alias("cas_file_number")).distinct()
    of_group = cases.join(members.withColumnRenamed("id", "cas_aliasid"), "cas_aliasid").join(outcomes.withColumn("_outcome", F.lit(1)), "cas_file_number", "left")
    facts = of_group.groupBy("joined").agg(
        F.max(flag_when(F.col("cas_case_status") != "C")).alias("open_case"), F.max(flag_when(F.col("_outcome") == 1)).alias("mental_health")
    )
    rows = members.withColumnRenamed("id", "person_id").join(people.select("person_id").distinct(), "person_id", "left_semi")
    rows = rows.join(sizes, "joined").join(facts, "joined", "left")
    return rows.select("person_id", "group_id", "person_ids", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("open_case", "mental_health")))


# Fields that are compared, and those of them in which a near miss counts as well.
SPELT = ("first", "last")
CODES = {
    "middle": "nam_middle_name", "language": "nam_interpreter", "gender": "nam_gender", "race": "nam_race",
    "ethnicity": "nam_ethnicity", "citizenship": "nam_citizenship", "country": "nam_country_born",
}
FIELDS = (*SPELT, "dob", *CODES)
# Levels of agreement; an unknown value on either side says nothing.
DIFFERENT, NEAR, EQUAL, UNKNOWN = range(4)
# Names shorter than this are too easily one letter apart by chance.
NEAR_LENGTH = 6
# Records sharing a key are paired in parts of about this many.
PART_RECORDS = 1000
LEARNING_ROUNDS = 50


def comparable_records(names: DataFrame) -> DataFrame:
    """Each name record once, its fields without outer blanks and in upper case."""
    text = lambda c: F.when(F.trim(c) != "", F.upper(F.trim(c)))
    return names.dropDuplicates([NAME_ID]).select(
        F.col(NAME_ID).alias("record"), F.col(LINK).alias("link"), text("nam_first_name").alias("first"),
        text("nam_last_name").alias("last"), parse_date(F.trim("nam_dob")).alias("dob"),
        *((F.coalesce(text(c), F.lit(DEFAULT_LANGUAGE)) if name == "language" else text(c)).alias(name) for name, c in CODES.items()),
    )


def _near_names(a: Column, b: Column) -> Column:
    return (F.greatest(F.length(a), F.length(b)) >= NEAR_LENGTH) & (F.levenshtein(a, b) == 1)


def _near_dates(a: Column, b: Column) -> Column:
    """Two of year, month and day agree."""
    return sum((part(a) == part(b)).cast("int") for part in (F.year, F.month, F.dayofmonth)) == 2


def _level(field: str) -> Column:
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    near = _near_names(a, b) if field in SPELT else _near_dates(a, b) if field == "dob" else F.lit(False)
    return F.when(a.isNull() | b.isNull(), UNKNOWN).when(a == b, EQUAL).when(near, NEAR).otherwise(DIFFERENT)


def candidate_pairs(records: DataFrame) -> DataFrame:
    """Pairs that agree on two of first name, last name and birth date.

    Namesakes with different or unknown birth dates must share gender and race as well. Each pair comes from the first key that its records share, so none comes twice. Keys
    shared by many records are spread over parts.
    """
    keys = [F.struct("dob", "first"), F.struct("dob", "last"), F.struct("first", "last", "gender", "race")]
    known = [F.col(a).isNotNull() & F.col(b).isNotNull() for a, b in (("dob", "first"), ("dob", "last"), ("first", "last"))]
    hashed = [F.when(ok, F.xxhash64(F.lit(n), key)) for n, (ok, key) in enumerate(zip(known, keys))]
    keyed = records.withColumn("keys", F.array(*hashed)).select("*", F.posexplode("keys").alias("place", "key")).where("key is not null")
    parts = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key", F.ceil(F.col("n") / PART_RECORDS).alias("parts"))
    keyed = keyed.join(parts, "key")
    left = keyed.withColumn("part", F.pmod(F.xxhash64("record"), F.col("parts")))
    right = keyed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    pairs = left.alias("a").join(right.alias("b"), F.expr("a.key = b.key and a.part = b.part and a.record < b.record"))
    earlier = [F.slice(f"{side}.keys", F.lit(1), F.col("a.place")) for side in "ab"]
    shared_before = F.exists(F.zip_with(*earlier, lambda x, y: F.coalesce(x == y, F.lit(False))), lambda same: same)
    one_letter = (F.col("a.last") == F.col("b.last")) | _near_names(F.col("a.last"), F.col("b.last"))
    alike = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in CODES] + [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("first", "dob")]
    for same in alike:
        one_letter = one_letter & same
    return pairs.where(~shared_before).select(
        F.col("a.record").alias("record_a"), F.col("b.record").alias("record_b"),
        flag_when(F.col("a.link") == F.col("b.link")).alias("linked"), F.coalesce(one_letter, F.lit(False)).alias("alike"),
        *(_level(field).alias(field) for field in FIELDS),
    )


def chance_agreement(records: DataFrame) -> dict[tuple[str, int], float]:
    """How often two records drawn at random are equal, or near, in each field, from all values' counts."""
    dates = {"year+month": "yyyyMM", "year+day": "yyyydd", "month+day": "MMdd"}
    values = {c: F.col(c).cast("string") for c in FIELDS} | {name: F.date_format("dob", form) for name, form in dates.items()}
    listed = records.select(F.explode(F.array(*(F.struct(F.lit(name).alias("field"), v.alias("value")) for name, v in values.items()))).alias("v"))
    counts = reliable_checkpoint(listed.select("v.*").where("value is not null").groupBy("field", "value").agg(F.count("*").cast("double").alias("n")))
    totals = {r.field: (r.total, r.squares) for r in counts.groupBy("field").agg(F.sum("n").alias("total"), F.sum(F.col("n") ** 2).alias("squares")).collect()}
    share = {field: squares / total**2 for field, (total, squares) in totals.items()}
    chance = {(field, EQUAL): share.get(field, 0.0) for field in FIELDS}
    chance["dob", NEAR] = sum(share.get(name, 0.0) for name in dates) - len(dates) * share.get("dob", 0.0)

    # Names one letter apart become equal when a letter is left out of one or both.
    shorter = F.transform(F.sequence(F.lit(1), F.length("value")), lambda i: F.concat(F.substring("value", F.lit(1), i - 1), F.substring("value", i + 1, F.length("value"))))
    variants = counts.where(F.col("field").isin(*SPELT)).withColumn("variant", F.explode(F.array_distinct(F.concat(F.array("value"), shorter))))
    near = variants.alias("a").join(variants.alias("b"), F.expr("a.field = b.field and a.variant = b.variant and a.value < b.value"))
    near = near.where(_near_names(F.col("a.value"), F.col("b.value"))).select("a.field", F.col("a.value").alias("x"), F.col("b.value").alias("y"), (F.col("a.n") * F.col("b.n")).alias("n"))
    for r in near.distinct().groupBy("field").agg(F.sum("n").alias("n")).collect():
        chance[r.field, NEAR] = 2 * r.n / totals[r.field][0] ** 2
    return chance


def learn_weights(patterns: np.ndarray, counts: np.ndarray, chance: dict[tuple[str, int], float], records: int) -> tuple[float, np.ndarray]:
    """(log odds of a random pair being one person, log weight of each field and level).

    Expectation and maximisation in turn over the patterns of agreement, whose number is
    bounded by the levels. What agreement by chance is worth is known and stays fixed.
    """
    least = 1.0 / max(records, 2) ** 2
    by_chance = np.ones((len(FIELDS), 4))
    for i, field in enumerate(FIELDS):
        equal, near = (max(chance.get((field, level), 0.0), least) for level in (EQUAL, NEAR))
        by_chance[i, [DIFFERENT, NEAR, EQUAL]] = max(1 - equal - near, least), near, equal
    all_pairs = records * (records - 1) / 2
    share, same = min(0.3 * records / all_pairs, 0.5), np.tile([0.15, 0.05, 0.8, 1.0], (len(FIELDS), 1))
    for _ in range(LEARNING_ROUNDS):
        weights = np.log(same / by_chance)
        odds = np.log(share / (1 - share)) + weights[np.arange(len(FIELDS)), patterns].sum(axis=1)
        belief = counts / (1 + np.exp(-np.clip(odds, -500, 500)))
        share = float(np.clip(belief.sum() / all_pairs, least, 0.5))
        for level in (DIFFERENT, NEAR, EQUAL):
            same[:, level] = belief @ (patterns == level) + 0.5
        same[:, :3] /= same[:, :3].sum(axis=1, keepdims=True)
    return float(np.log(share / (1 - share))), np.log(same / by_chance)


def relink_people(names: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """Pairs of name records judged to be one person by names, birth date and demographic fields.

    Ids take no part in the judgement. Records that differ by one letter of a long last name
    at most always count, if first name and birth date are known. Fewer than two records, or
    none that agree on anything, give no row.

    Returns (record_a, record_b, probability, linked: 1 if the alias links join them already).
    """
    records = reliable_checkpoint(comparable_records(names))
    pairs = reliable_checkpoint(candidate_pairs(records))
    seen = pairs.groupBy(*FIELDS).count().collect()
    prior, weights = 0.0, np.zeros((len(FIELDS), 4))
    if seen:
        patterns, counts = np.array([r[:-1] for r in seen]), np.array([r[-1] for r in seen], float)
        prior, weights = learn_weights(patterns, counts, chance_agreement(records), records.count())
    odds = F.lit(prior)
    for field, levels in zip(FIELDS, weights.tolist()):
        odds = odds + F.element_at(F.array(*map(F.lit, levels)), F.col(field) + 1)
    probability = 1 / (1 + F.exp(-odds))
    judged = pairs.withColumn("probability", F.when(F.col("alike"), F.greatest(probability, F.lit(least_probability))).otherwise(probability))
    return judged.where(F.col("probability") >= least_probability).select("record_a", "record_b", "probability", "linked")
