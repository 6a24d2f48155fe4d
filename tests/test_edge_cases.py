"""Small inputs, made up for the tests, on which a simpler rule would go wrong."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from casewise.operators import design, exports, features, identity
from casewise.sources.tables import declared_schema


def test_equal_remainders_go_by_stratum_key():
    sizes = {("a",): 10, ("b",): 40, ("c",): 70}
    assert design.largest_remainder(sizes, {("a",): 1, ("b",): 4, ("c",): 7}, 4) == {("a",): 1, ("b",): 1, ("c",): 2}


def export_lines(spark, lines):
    rows = [(n, "names.csv", n, line.encode("latin-1")) for n, line in enumerate(["header", *lines], 1)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line binary").select(declared_schema("export_lines").names)


def test_empty_first_field_is_a_field(spark):
    valid, bad = exports.parse_export_lines(export_lines(spark, [",2,3,4,5,6,7,8,9,10", "1,2,3"]))
    assert [r.line_no for r in valid.collect()] == [2]
    assert [(r.line_no, "3" in r.reason) for r in bad.collect()] == [(3, True)]


@pytest.mark.parametrize("length,release", [("99999999999DAYS", None), ("30DAYS", dt.date(2019, 1, 31)), ("1-3YRS", dt.date(2022, 1, 1))])
def test_sentence_lengths(spark, length, release):
    row = spark.range(1).select(features.release_date(F.lit("2019-01-01").cast("date"), F.lit(length)).alias("r")).first()
    assert row.r == release


@pytest.mark.parametrize(
    "street,wanted,unit",
    [
        ("12 Sterling", "12 STERLING", None),
        ("100 Flatbush Avenue", "100 FLATBUSH AVE", None),
        ("5 Court Street", "5 COURT ST", None),
        ("9 North Street Apt 4B", "9 NORTH ST", "4B"),
        ("20 West 4th Street #3", "20 W 4TH ST", "3"),
        ("7 Roomer Road Fl2", "7 ROOMER RD", "2"),
        ("8 United Place unit 6", "8 UNITED PL", "6"),
    ],
)
def test_street_forms(spark, street, wanted, unit):
    schema = declared_schema("addresses")
    given = {"adr_street1": street, "adr_city": "New York", "adr_zipcode": "10001"}
    rows = spark.createDataFrame([tuple(given.get(c) for c in schema.names)], schema)
    found = identity.standardize_addresses(rows).first()
    assert (found.street, found.unit, found.mailable) == (wanted, unit, True)
