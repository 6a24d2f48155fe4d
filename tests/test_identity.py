"""Identity jobs: SQL agreement, and alias chains against a brute-force walk."""

from __future__ import annotations

import pytest

from casewise.operators import identity
from casewise.plans import compare
from casewise.plans import identity as jobs
from casewise.plans import identity_sql
from casewise.sources.tables import Tables

CHECKED = ["person_identity", "candidate_duplicate_people", "latest_address", ]


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_identity_job_matches_sql(spark, request, name, folder):
    source = request.getfixturevalue(folder)
    sql = getattr(identity_sql, name.upper() + "_SQL")
    same_columns, extra, missing = compare.diff(getattr(jobs, name)(spark, source), sql, source)
    assert same_columns
    assert not extra, list(extra)[:3]
    assert not missing, list(missing)[:3]


def walk(links: dict, start: str) -> tuple[str, int]:
    """Follow links one at a time, as the definition reads."""
    path = [start]
    cur = start
    while True:
        nxt = links[cur]
        if nxt is None or nxt == cur:
            return cur, len(path) - 1
        if nxt not in links:
            return nxt, len(path)
        if nxt in path:
            cycle = path[path.index(nxt):]
            root = min(cycle, key=int)
            return root, path.index(root)
        path.append(nxt)
        cur = nxt


def test_alias_chains_on_made_up_links(spark):
    # Made-up links: a chain of three, a self-link, a NULL link, a dangling link,
    # a two-cycle entered from a tail, and a three-cycle.
    links = {
        "1": "1", "2": "1", "3": "2", "4": "3",
        "5": None, "6": "99",
        "10": "11", "11": "10", "12": "11", "13": "12",
        "20": "22", "21": "20", "22": "21",
    }
    df = spark.createDataFrame(list(links.items()), "nam_nameid string, nam_alias_link string")
    got = {r.nam_nameid: (r.root_id, r.hops) for r in identity.resolve_alias_chains(df).collect()}
    assert got == {k: walk(links, k) for k in links}


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    links = {str(n): str(n + 1) for n in range(1, 1001)} | {"2000": "2001", "2001": "2002", "2002": "2000", "1999": "2001"}
    rounds, store = [], identity.reliable_checkpoint
    monkeypatch.setattr(identity, "reliable_checkpoint", lambda rows: rounds.append(1) or store(rows))
    df = spark.createDataFrame(list(links.items()), "nam_nameid string, nam_alias_link string")
    got = {r.nam_nameid: (r.root_id, r.hops) for r in identity.resolve_alias_chains(df).collect()}
    assert got == {k: walk(links, k) for k in links}
    assert len(rounds) <= 17


def test_alias_chains_on_tables(spark, odd_dir):
    names = Tables(spark, odd_dir).name_records
    links = {r.nam_nameid: r.nam_alias_link for r in names.select("nam_nameid", "nam_alias_link").distinct().collect()}
    got = {r.nam_nameid: (r.root_id, r.hops) for r in identity.resolve_alias_chains(names).collect()}
    assert got == {k: walk(links, k) for k in links}


def test_standardized_addresses_keep_every_row(spark, small_dir):
    t = Tables(spark, small_dir)
    out = identity.standardize_addresses(t.addresses)
    assert out.count() == t.addresses.count()
    df = spark.createDataFrame(
        [("1", "1", "1/2/2019", "  123 west  Main Street Apt. 4B ", None, "new york", "ny", "10001-1234")],
        "adr_nameid string, adr_file_number string, adr_date string, adr_street1 string, adr_street2 string, "
        "adr_city string, adr_state string, adr_zipcode string",
    )
    row = identity.standardize_addresses(df).first()
    assert (row.street, row.unit, row.city, row.state, row.zip5, row.mailable) == (
        "123 W MAIN ST", "4B", "NEW YORK", "NY", "10001", True
    )
