"""Checks before mailing: addresses that may be facilities, and the whole mailable population."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.config import SENTENCE_DATE_FORMATS
from casewise.functions.dates import parse_date
from casewise.functions.text import flag_when
from casewise.operators import features
from casewise.operators.history import standard_text
from casewise.operators.identity import UNMAILABLE_FACILITY_KINDS

MOST_EDITS = 2
CROWDED_ADDRESS = 5


def address_review_list(mailable: DataFrame, latest: DataFrame, facilities: DataFrame, crowded: int = CROWDED_ADDRESS) -> DataFrame:
    """Mailable people whose address is nearly a facility's, or is shared by ``crowded`` people or more.

    A facility is close if its house number agrees and the rest of the street differs by at
    most two letters; the closest one is named. Units after a comma don't count for that,
    but tell shared addresses apart.
    """
    place = {"street": standard_text("adr_street1"), "city": standard_text("adr_city")}
    everyone = latest.select(*(c.alias(name) for name, c in place.items()))
    shared = everyone.groupBy("street", "city").agg(F.count("*").alias("people_at_address"))
    people = mailable.select("person_id", *(c.alias(name) for name, c in place.items()))
    people = people.withColumn("building", F.trim(F.substring_index("street", ",", 1)))

    def split(street: str) -> tuple:
        number = F.substring_index(street, " ", 1)
        return number, F.trim(F.substring(street, F.length(number) + 1, F.length(street)))

    listed = facilities.where(F.col("facility_kind").isin(*UNMAILABLE_FACILITY_KINDS)).select("facility_id", standard_text("street").alias("other"))
    number, rest = split("other")
    listed = listed.select("facility_id", number.alias("number"), rest.alias("other_rest"))
    number, rest = split("building")
    buildings = people.select("building").distinct().withColumns({"number": number, "rest": rest})
    close = buildings.join(listed, "number").withColumn("edits", F.levenshtein("rest", "other_rest")).where(F.col("edits") <= MOST_EDITS)
    closest = close.groupBy("building").agg(F.min(F.struct("edits", "facility_id")).alias("closest"))

    at_place = F.expr("p.street <=> s.street and p.city <=> s.city")
    rows = people.join(closest, "building", "left").alias("p").join(shared.alias("s"), at_place)
    doubtful = F.col("closest").isNotNull() | (F.col("people_at_address") >= crowded)
    return rows.where(doubtful).select("person_id", "p.street", "p.city", "closest.facility_id", "closest.edits", "people_at_address")


def population_dataset(
    clean: DataFrame, mailable: DataFrame, identity: DataFrame, sentences: DataFrame, case_events: DataFrame, as_of: dt.date
) -> DataFrame:
    """Each mailable person's cleaned cases, one row for each different sentence, with identity, address and indicators.

    A case without a sentence has one row. Repeated rows and further social-work or
    investigator dates of a case add none.
    """
    cases = clean.join(mailable.select("person_id"), "person_id", "left_semi")
    strata = features.demographic_strata(cases).select("person_id", "case_id", "female", "felony_indictment").distinct()
    facts = cases.select(
        "person_id", "case_id", F.col("docket_number").alias("cas_docket"), F.col("indictment_number").alias("cas_indictment"),
        F.col("case_open_date").alias("cas_open_date"), F.col("case_close_date").alias("cas_closed_date"),
        F.col("top_charge").alias("cas_tc_number"), F.col("top_charge_desc").alias("cas_tc_short"),
        F.col("final_charge").alias("cas_fc_number"), F.col("final_charge_desc").alias("cas_fc_short"), "went_to_trial",
    ).distinct()
    case_ids = cases.select("case_id").distinct()
    own = sentences.withColumnRenamed("snt_file_number", "case_id").join(case_ids, "case_id", "left_semi")
    spoken = own.select("case_id", "snt_type", "snt_length", "snt_condition", parse_date("snt_date", SENTENCE_DATE_FORMATS).alias("snt_date")).distinct()
    custody = features.incarceration_status(own.withColumnRenamed("case_id", "snt_file_number"), as_of)
    custody = custody.select(F.col("snt_file_number").alias("case_id"), "custody")
    dated = cases.select(F.col("case_id").alias("cas_file_number"), "case_open_date", "case_close_date").distinct()
    seen = features.appearance_features(dated, case_events)
    seen = seen.select(F.col("cas_file_number").alias("case_id"), F.col("disposed_at_first").alias("disposed_at_arraignment"))
    rows = facts.join(strata, ["person_id", "case_id"]).join(spoken, "case_id", "left").join(custody, "case_id", "left").join(seen, "case_id")
    rows = rows.join(identity, "person_id").join(mailable, "person_id")
    return rows.select(
        "person_id", "case_id", "cas_docket", "cas_indictment", "cas_open_date", "cas_closed_date", "cas_tc_number", "cas_tc_short",
        "cas_fc_number", "cas_fc_short", "snt_type", "snt_length", "snt_condition", "snt_date", "first_name", "last_name", "language",
        "race", "ethnicity", "citizenship", "nysids", "adr_street1", "adr_street2", "adr_city", "adr_state", "adr_zipcode",
        "disposed_at_arraignment", "went_to_trial", "female", flag_when(F.col("custody") == "local").alias("local_incarceration"),
        flag_when(F.col("custody") == "upstate").alias("upstate_incarceration"), "felony_indictment",
    ).distinct()
