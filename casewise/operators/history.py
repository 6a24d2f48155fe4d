"""What happened to each person over time: case entries in date order, and moves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.config import ADDRESS_DATE_FORMATS
from casewise.functions.dates import parse_date
from casewise.operators.cohort import FILE, PERSON
from casewise.operators.identity import ADDRESS_COLUMNS, LINK, NAME_ID, as_number


KINDS: tuple[str, ...] = ("event", "disposition", "sentence")


def case_entries(df: DataFrame, kind: str, file: str, date: str, code: str, detail: str) -> DataFrame:
    """Rows of a case table as (case_id, entry_date, kind, code, detail, rest), the kind by its number in ``KINDS``.

    ``rest`` keeps rows apart that differ only in other columns. It is the date as written, or
    where there are more columns a digest of them, so long notes are not shuffled.
    """
    others = [c for c in df.columns if c not in (file, code, detail)]
    rest = F.col(date).cast("binary") if others == [date] else F.unhex(F.md5(F.to_json(F.struct(*others))))
    return df.select(
        F.col(file).alias("case_id"),
        parse_date(date).alias("entry_date"),
        F.lit(KINDS.index(kind) + 1).alias("kind"),
        F.col(code).alias("code"),
        F.col(detail).alias("detail"),
        rest.alias("rest"),
    )


def person_case_timeline(cases: DataFrame, events: DataFrame, dispositions: DataFrame, sentences: DataFrame) -> DataFrame:
    """Every event, disposition and sentence of each person's cases, numbered in date order.

    Undated entries come last. On one day the order is by case, then event, disposition,
    sentence, then code and detail. Repeated rows tie in that order, so they share a position
    and the first of them stays; no separate pass has to find them.
    """
    owners = cases.filter(F.col(PERSON).isNotNull()).select(F.col(PERSON).alias("person_id"), F.col(FILE).alias("case_id")).distinct()
    entries = (
        case_entries(events, "event", "evt_file_number", "evt_event_date", "evt_purpose", "evt_attorney")
        .unionByName(case_entries(dispositions, "disposition", "dsp_file_number", "dsp_date", "dsp_action", "dsp_final_chg_short"))
        .unionByName(case_entries(sentences, "sentence", "snt_file_number", "snt_date", "snt_type", "snt_length"))
    )
    in_order = Window.partitionBy("person_id").orderBy(F.asc_nulls_last("entry_date"), "case_id", "kind", "code", "detail", "rest")
    numbered = entries.join(owners, "case_id").withColumns({
        "position": F.dense_rank().over(in_order),
        "first": F.rank().over(in_order) == F.row_number().over(in_order),
    })
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("kind")
    return numbered.where("first").select("person_id", "position", "entry_date", "case_id", kind, "code", "detail")


def standard_text(c: str) -> Column:
    """Address text for telling moves from spellings: upper case, single blanks, ST and AVE; empty gives NULL."""
    text = F.upper(F.trim(F.regexp_replace(F.col(c), r"\s+", " ")))
    for word, short in (("STREET", "ST"), ("AVENUE", "AVE")):
        text = F.regexp_replace(text, rf"\b{word}\b", short)
    return F.when(text != "", text)


def address_change_history(addresses: DataFrame, names: DataFrame) -> DataFrame:
    """Each person's first address (move 0) and every later day on which the address differs.

    ``addresses_so_far`` counts different addresses, so moving back adds none. Of several
    addresses on one day, the one of the smallest name record and case counts.
    """
    owners = names.select(F.col(NAME_ID).alias("adr_nameid"), F.col(LINK).alias("person_id")).distinct()
    parts = {"street1": "adr_street1", "street2": "adr_street2", "city": "adr_city", "zipcode": "adr_zipcode"}
    address = F.struct(*(standard_text(c).alias(name) for name, c in parts.items()))
    rows = addresses.withColumn("since", parse_date("adr_date", ADDRESS_DATE_FORMATS)).withColumn("address", address)
    rows = rows.filter(F.col("since").isNotNull() & F.col("address.street1").isNotNull()).join(owners, "adr_nameid")
    preferred = F.struct(
        as_number("adr_nameid").alias("name"), as_number("adr_file_number").alias("file"), *ADDRESS_COLUMNS, "address"
    )
    days = rows.groupBy("person_id", "since").agg(F.min(preferred)["address"].alias("address"))

    by_date = Window.partitionBy("person_id").orderBy("since")
    moves = days.withColumn("before", F.lag("address").over(by_date)).filter(~F.col("address").eqNullSafe(F.col("before")))
    first_time = F.row_number().over(Window.partitionBy("person_id", "address").orderBy("since")) == 1
    return moves.withColumn("new", first_time.cast("int")).select(
        "person_id",
        (F.row_number().over(by_date) - 1).alias("move_number"),
        "since",
        "address.*",
        F.sum("new").over(by_date).cast("int").alias("addresses_so_far"),
    )
