"""Jobs around the people of the survey: hidden identities, addresses to check, the population file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from casewise.config import EXPORT_AS_OF
from casewise.operators import identity, linkage, mailing_review, people, redaction
from casewise.plans.survey import cohort_clean_frame, cohort_people, rules_for
from casewise.session import reliable_checkpoint
from casewise.sources.tables import Tables


def relink_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name records that belong to one person by their content."""
    return linkage.relink_people(Tables(spark, source_dir).name_records)


def hidden_exclusions(spark: SparkSession, source_dir: str, as_of: dt.date = EXPORT_AS_OF, months: int = 36) -> DataFrame:
    """Eligible people with further person ids, and whether a case there should have excluded them."""
    t = Tables(spark, source_dir)
    eligible = reliable_checkpoint(cohort_people(t, rules_for(as_of, months)).select("person_id"))
    return linkage.hidden_exclusions(eligible, t.name_records, t.case_files, t.dispositions)


def redacted_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survey comments without names, case numbers and attorney codes."""
    t = Tables(spark, source_dir)
    return redaction.redacted_comments(t.survey_responses, t.name_records, t.case_files)


def address_review_list(spark: SparkSession, source_dir: str, as_of: dt.date = EXPORT_AS_OF, months: int = 36) -> DataFrame:
    """Mailable people whose address needs a look before the mail-out."""
    t = Tables(spark, source_dir)
    latest = reliable_checkpoint(identity.latest_address(t.addresses, t.name_records))
    mailable = identity.mailable_people(cohort_people(t, rules_for(as_of, months)), latest, t.facilities)
    return mailing_review.address_review_list(mailable, latest, t.facilities)


def population_dataset(spark: SparkSession, source_dir: str, as_of: dt.date = EXPORT_AS_OF, months: int = 6) -> DataFrame:
    """Each mailable client's eligible cases with all that a stratified sample needs.

    Addresses and identities are resolved for the people of the cleaned frame only.
    """
    t, rules = Tables(spark, source_dir), rules_for(as_of, months)
    clean = reliable_checkpoint(cohort_clean_frame(t, rules))
    records = reliable_checkpoint(people.records_of_people(t.name_records, clean.select("person_id").distinct()))
    own_addresses = t.addresses.join(records.selectExpr("nam_nameid as adr_nameid"), "adr_nameid", "left_semi")
    in_frame = clean.select("person_id").distinct()
    mailable = reliable_checkpoint(identity.mailable_people(in_frame, identity.latest_address(own_addresses, records), t.facilities))
    return mailing_review.population_dataset(
        clean, mailable, identity.person_identity(records, t.case_files), t.sentences, t.case_events, as_of
    )
