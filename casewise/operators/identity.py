"""Who is who: identities, alias chains, duplicate candidates and addresses of persons.

A person is the alias group named by ``nam_alias_link``. These operators resolve a
person's name records into one identity, follow alias chains to their root, find
persons that share a name and birth date, and pick each person's latest address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.config import ADDRESS_DATE_FORMATS
from casewise.functions.dates import parse_date
from casewise.functions.text import collapse_spaces, normalized_street
from casewise.session import reliable_checkpoint

LINK = "nam_alias_link"
NAME_ID = "nam_nameid"


def as_number(c: str | Column) -> Column:
    """An identifier compared as an integer (text that is not a number sorts last)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast("decimal(38,0)")


def record_recency(cases: DataFrame) -> DataFrame:
    """Per client name record: the latest parsed open date of its cases."""
    return cases.groupBy(F.col("cas_clientid").alias(NAME_ID)).agg(F.max(parse_date("cas_open_date")).alias("_recency"))


def first_known(value: str) -> Column:
    """The non-NULL ``value`` of the record with the smallest numeric id having one."""
    v = F.col(value)
    return F.min(F.when(v.isNotNull(), F.struct(as_number(NAME_ID).alias("k"), F.col(NAME_ID).alias("id"), v.alias("v"))))[
        "v"
    ]


def person_identity(names: DataFrame, cases: DataFrame) -> DataFrame:
    """Per person: current name (most recent record), first known codes, all state ids."""
    records = names.dropDuplicates([NAME_ID, LINK]).join(record_recency(cases), NAME_ID, "left")
    most_recent = F.min(
        F.struct(
            F.col("_recency").isNull().alias("undated"),
            (F.lit(0) - F.unix_date("_recency")).alias("newest"),
            as_number(NAME_ID).alias("k"),
            F.col(NAME_ID).alias("id"),
            F.col("nam_first_name").alias("first"),
            F.col("nam_last_name").alias("last"),
        )
    )
    return records.groupBy(F.col(LINK).alias("person_id")).agg(
        most_recent["first"].alias("first_name"),
        most_recent["last"].alias("last_name"),
        first_known("nam_interpreter").alias("language"),
        first_known("nam_race").alias("race"),
        first_known("nam_ethnicity").alias("ethnicity"),
        first_known("nam_citizenship").alias("citizenship"),
        F.array_sort(F.collect_set("nam_nysid")).alias("nysids"),
    )


def follow_links(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ids with the end of their chain and the links to it, ids whose chain runs into a cycle).

    ``links`` has columns id and link. Each round doubles the links followed at once: an id
    takes over where the id it has reached so far has got to. An id that is still under way
    after as many links as there are such ids is in a cycle or leads into one; ``reached`` is
    then in the cycle, and ``least`` is the smallest id, as a number, from each id onward.
    """
    ends_here = F.col("link").isNull() | (F.col("link") == F.col("id"))
    number = F.struct(as_number("id").alias("number"), F.col("id").alias("id"))
    state = links.select(
        "id", "link", F.when(ends_here, F.col("id")).otherwise(F.col("link")).alias("reached"),
        F.when(ends_here, 0).otherwise(1).alias("hops"), ends_here.alias("ended"), number.alias("least"),
    )
    state, followed, last_round = reliable_checkpoint(state), 1, False
    while (under_way := state.where("not ended").count()) and not last_round:
        last_round = followed > under_way
        ahead = state.select(F.col("id").alias("reached"), *(F.col(c).alias(f"next_{c}") for c in ("reached", "hops", "ended", "least")))
        moved = state.where("not ended").join(ahead, "reached", "left").select(
            "id", "link", F.coalesce("next_reached", "reached").alias("reached"),
            (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
            F.coalesce("next_ended", F.lit(True)).alias("ended"), F.least("least", "next_least").alias("least"),
        )
        state, followed = reliable_checkpoint(state.where("ended").unionByName(moved)), 2 * followed
    return state.where("ended"), state.where("not ended")


def resolve_alias_chains(names: DataFrame) -> DataFrame:
    """Every name record with the root of its alias chain and the links followed.

    A chain ends at a self-link, a NULL link or an id with no record; in a cycle the smallest
    id becomes the root. A chain of a thousand links takes ten rounds.
    """
    links = names.select(F.col(NAME_ID).alias("id"), F.col(LINK).alias("link")).dropDuplicates(["id"])
    ended, circling = follow_links(links)
    in_cycle = circling.select(F.col("reached").alias("id")).distinct()
    roots = circling.join(in_cycle, "id", "left_semi").where("least.id = id").select("id", F.lit(True).alias("is_root"))
    cut = circling.select("id", "link").join(roots, "id", "left")
    reopened, _ = follow_links(cut.select("id", F.when(F.col("is_root"), F.col("id")).otherwise(F.col("link")).alias("link")))
    found = ended.unionByName(reopened)
    return found.select(F.col("id").alias(NAME_ID), F.col("reached").alias("root_id"), F.col("hops").cast("int").alias("hops"))


PART_PERSONS = 1000


def name_identity() -> Column:
    """Normalised full name: first, space, last; trimmed, single-spaced, upper case."""
    return F.upper(collapse_spaces(F.concat(F.col("nam_first_name"), F.lit(" "), F.col("nam_last_name"))))


def candidate_duplicate_people(names: DataFrame) -> DataFrame:
    """Pairs of persons sharing a normalised name and birth date, with shared count and state id.

    The pairs are the result, so persons sharing an identity are paired by a join on
    the identity after reducing records to distinct (identity, person). Identities of one
    person are left out first, and one shared by many is paired in parts of about
    ``PART_PERSONS`` persons, each a key of its own.
    """
    ident = (
        names.filter(F.col("nam_first_name").isNotNull() & F.col("nam_last_name").isNotNull())
        .select(F.col(LINK).alias("person"), name_identity().alias("name"), parse_date("nam_dob").alias("dob"))
        .filter(F.col("dob").isNotNull())
        .distinct()
    )
    parts = F.ceil(F.count(F.lit(1)) / PART_PERSONS).alias("parts")
    shared = ident.groupBy("name", "dob").agg(F.count(F.lit(1)).alias("persons"), parts).filter("persons > 1")
    ident = ident.join(shared, ["name", "dob"])
    a = ident.select(F.col("person").alias("person_a"), "name", "dob", F.pmod(F.xxhash64("person"), F.col("parts")).alias("part"))
    b = ident.select(F.col("person").alias("person_b"), "name", "dob", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    pairs = (
        a.join(b, ["name", "dob", "part"])
        .filter(F.col("person_a") < F.col("person_b"))
        .groupBy("person_a", "person_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    ids = names.filter(F.col("nam_nysid").isNotNull()).select(F.col(LINK).alias("person"), "nam_nysid").distinct()
    via_a = pairs.select("person_a", "person_b").join(ids.withColumnRenamed("person", "person_a"), "person_a")
    same = (
        via_a.join(ids.withColumnRenamed("person", "person_b"), ["person_b", "nam_nysid"], "left_semi")
        .select("person_a", "person_b")
        .distinct()
        .withColumn("_same", F.lit(1))
    )
    return pairs.join(same, ["person_a", "person_b"], "left").select(
        "person_a", "person_b", "shared", F.coalesce("_same", F.lit(0)).cast("int").alias("same_nysid")
    )


ADDRESS_COLUMNS: tuple[str, ...] = (
    "adr_type", "adr_street1", "adr_street2", "adr_city", "adr_state", "adr_zipcode", "adr_ph_number",
)


def latest_address(addresses: DataFrame, names: DataFrame) -> DataFrame:
    """Per person: the address with the latest date over all the person's records and cases."""
    owners = names.select(F.col(NAME_ID).alias("adr_nameid"), F.col(LINK).alias("person_id")).distinct()
    rows = addresses.join(owners, "adr_nameid").withColumn("adr_date", parse_date("adr_date", ADDRESS_DATE_FORMATS))
    best = F.min(
        F.struct(
            F.col("adr_date").isNull().alias("undated"),
            (F.lit(0) - F.unix_date("adr_date")).alias("newest"),
            as_number("adr_nameid").alias("k1"),
            as_number("adr_file_number").alias("k2"),
            *[F.col(c) for c in ADDRESS_COLUMNS],
            F.col("adr_nameid"),
            F.col("adr_file_number"),
            F.col("adr_date"),
        )
    ).alias("best")
    return rows.groupBy("person_id").agg(best).select(
        "person_id",
        "best.adr_nameid",
        "best.adr_file_number",
        "best.adr_date",
        *[f"best.{c}" for c in ADDRESS_COLUMNS],
    )


# Street words and facility kinds that cannot receive a mailed survey.
UNMAILABLE_STREETS: tuple[str, ...] = ("HOMELESS", "UNDOMICILED")
UNMAILABLE_WORDS: tuple[str, ...] = ("SHELTER", "HOSPITAL", "REHAB")
UNMAILABLE_FACILITY_KINDS: tuple[str, ...] = ("SHELTER", "HOSPITAL", "REHAB")


def mailable_people(people: DataFrame, latest: DataFrame, facilities: DataFrame) -> DataFrame:
    """Eligible people whose latest address is a street that can receive mail.

    Streets of facilities that take no personal mail are excluded.
    """
    street = normalized_street("adr_street1")
    facility_streets = (
        facilities.filter(F.col("facility_kind").isin(*UNMAILABLE_FACILITY_KINDS))
        .select(normalized_street("street").alias("_street"))
        .distinct()
    )
    rows = latest.join(people.select("person_id"), "person_id", "left_semi").withColumn("_street", street)
    ok = (
        F.col("_street").isNotNull()
        & (F.col("_street") != "")
        & ~F.col("_street").isin(*UNMAILABLE_STREETS)
    )
    for word in UNMAILABLE_WORDS:
        ok = ok & ~F.col("_street").contains(word)
    return rows.filter(ok).join(facility_streets, "_street", "left_anti").select(
        "person_id", "adr_street1", "adr_street2", "adr_city", "adr_state", "adr_zipcode", "adr_date"
    )


# Postal abbreviations of common street suffixes and directions.
STREET_ABBREVIATIONS: tuple[tuple[str, str], ...] = (
    ("STREET", "ST"), ("AVENUE", "AVE"), ("BOULEVARD", "BLVD"), ("ROAD", "RD"), ("PLACE", "PL"),
    ("DRIVE", "DR"), ("LANE", "LN"), ("COURT", "CT"), ("TERRACE", "TER"), ("PARKWAY", "PKWY"),
    ("HIGHWAY", "HWY"), ("SQUARE", "SQ"),
)
DIRECTION_ABBREVIATIONS: tuple[tuple[str, str], ...] = (("EAST", "E"), ("WEST", "W"), ("NORTH", "N"), ("SOUTH", "S"))
# A unit word stands apart from its number, unless the number starts with a digit.
UNIT_PATTERN = r"(?:^|\s)(?:(?:APT|APARTMENT|UNIT|STE|SUITE|RM|ROOM|FL|FLOOR)(?:\s*#\s*|\s+|(?=[0-9]))|#\s*)([0-9A-Z-]+)$"


def standardize_addresses(addresses: DataFrame) -> DataFrame:
    """Postal form of each address: upper case, single spaces, suffix abbreviations, unit split out, 5-digit zip.

    Only the last word of a street is abbreviated as its suffix, and a direction only
    where it precedes the street's name. ``mailable`` is false for missing or homeless
    streets and without a city or zip; ``zip_valid`` tells whether
    a five-digit zip was found.
    """
    street = F.upper(collapse_spaces(F.regexp_replace(F.col("adr_street1"), r"[.,]", " ")))
    second = F.upper(collapse_spaces(F.regexp_replace(F.col("adr_street2"), r"[.,]", " ")))
    unit_in_street = F.regexp_extract(street, UNIT_PATTERN, 1)
    unit_in_second = F.regexp_extract(second, UNIT_PATTERN, 1)
    unit = F.coalesce(
        F.when(unit_in_second != "", unit_in_second),
        F.when(unit_in_street != "", unit_in_street),
        F.when(second.isNotNull() & (second != ""), second),
    )
    street_only = F.trim(F.regexp_replace(street, UNIT_PATTERN, ""))
    suffixes = "|".join(word for pair in STREET_ABBREVIATIONS for word in pair)
    for word, abbr in STREET_ABBREVIATIONS:
        street_only = F.regexp_replace(street_only, rf"(?<=\S )(?<!^[0-9]{{1,6}} ){word}$", abbr)
    for word, abbr in DIRECTION_ABBREVIATIONS:
        street_only = F.regexp_replace(street_only, rf"^([0-9-]+ ){word} (?!(?:{suffixes})$)", f"$1{abbr} ")
    zip5 = F.regexp_extract(F.coalesce(F.col("adr_zipcode"), F.lit("")), r"([0-9]{5})", 1)
    out = addresses.select(
        "adr_nameid",
        "adr_file_number",
        parse_date("adr_date", ADDRESS_DATE_FORMATS).alias("adr_date"),
        F.when(street_only != "", street_only).alias("street"),
        unit.alias("unit"),
        F.when(F.upper(collapse_spaces("adr_city")) != "", F.upper(collapse_spaces("adr_city"))).alias("city"),
        F.upper(F.trim("adr_state")).alias("state"),
        F.when(zip5 != "", zip5).alias("zip5"),
    )
    return out.withColumns(
        {
            "zip_valid": F.col("zip5").isNotNull(),
            "mailable": F.coalesce(
                F.col("street").isNotNull()
                & ~F.col("street").isin(*UNMAILABLE_STREETS)
                & F.col("city").isNotNull()
                & F.col("zip5").isNotNull(),
                F.lit(False),
            ),
        }
    )
