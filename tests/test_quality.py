"""Data-quality jobs: SQL agreement, and the export parser against a plain-Python reading."""

from __future__ import annotations

import json
import re

import pytest

from casewise.operators import exports, quality
from casewise.plans import compare
from casewise.plans import quality as jobs
from casewise.plans import quality_sql
from casewise.sources.tables import EXPORT_TABLES, Tables

CHECKED = ["case_key_violations", "blank_junk_fields", "orphan_records", "unmatched_trials"]


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_quality_job_matches_sql(spark, request, name, folder):
    source = request.getfixturevalue(folder)
    sql = getattr(quality_sql, name.upper() + "_SQL")
    same_columns, extra, missing = compare.diff(getattr(jobs, name)(spark, source), sql, source)
    assert same_columns
    assert not extra, list(extra)[:3]
    assert not missing, list(missing)[:3]


def read_records(lines_by_file: dict[str, list[tuple[int, bytes]]]):
    """The export rules read line by line in plain Python."""
    good, bad = {}, {}
    field = re.compile(r'"(?:[^"]|"")*"|[^,"]*')
    for name, rows in lines_by_file.items():
        texts = []
        for no, raw in sorted(rows):
            t = raw.decode("latin-1")
            if t.endswith("\r"):
                t = t[:-1]
            texts.append((no, t.rstrip(" ")))
        i = 0
        texts = [x for x in texts if x[0] > 1]
        while i < len(texts):
            start, rec = texts[i]
            i += 1
            while rec.count('"') % 2 == 1 and i < len(texts):
                rec = rec + "\n" + texts[i][1]
                i += 1
            if rec.count('"') % 2 == 1:
                bad[(name, start)] = "unclosed quote"
                continue
            fields, pos = [], 0
            ok = True
            while True:
                m = field.match(rec, pos)
                fields.append(m.group(0))
                pos = m.end()
                if pos == len(rec):
                    break
                if rec[pos] != ",":
                    ok = False
                    break
                pos += 1
            if not ok:
                bad[(name, start)] = "bad quoting"
            elif len(fields) != 10:
                bad[(name, start)] = f"field count {len(fields)}"
            else:
                vals = [f[1:-1].replace('""', '"') if f.startswith('"') else f for f in fields]
                good[(name, start)] = tuple(None if v in ("", " ", "00000000") else v for v in vals)
    return good, bad


def check_parser(spark, lines_df, block_lines):
    valid, quarantined = exports.parse_export_lines(lines_df, block_lines)
    by_file: dict[str, list] = {}
    for r in lines_df.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, bytes(r.line)))
    good, bad = read_records(by_file)
    got_good = {(r.file_name, r.line_no): tuple(r)[2:] for r in valid.collect()}
    got_bad = {(r.file_name, r.line_no): r.reason for r in quarantined.collect()}
    assert got_good == good
    assert got_bad == bad


def test_parser_on_made_up_lines(spark):
    # Made-up export lines: a record broken over two lines, a lone quote, an unquoted
    # first field, doubled quotes, a stray quote, a backslash field, CR and padding,
    # and a record left open at the end of the file.
    header = b'"nam_nameid","nam_alias_link","nam_last_name","nam_first_name","nam_dob","nam_interpreter","nam_race","nam_gender","nam_citizenship","nam_notes"'
    good = b'"1","1","DOE","JANE","19800101","","B","F","Y",""'
    lines = [
        header, good, b'"2","2","ROE","RI\xd1A","19800101","","B","F","Y","note', b'continued"',
        b'3,"3","X","Y","","","","","",""\r', b'"', b'"4","4","SAY ""HI""","A","","","","","","x"   ',
        b'"5","5","O"NEIL","B","","","","","",""', b'"6","6","A","B","","","","","","\\"',
        b'"7","7","A","B"', b'"8","8","A","B","","","","","","open',
    ]
    rows = [(i + 1, "f1.csv", i + 1, bytearray(b)) for i, b in enumerate(lines)]
    rows += [(100 + i, "f2.csv", i + 1, bytearray(b)) for i, b in enumerate([header, good, good])]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line binary")
    for block in (2, 3, 100_000):
        check_parser(spark, df, block)


def test_parser_on_export_table(spark, small_dir):
    check_parser(spark, Tables(spark, small_dir).export_lines, 7)


def test_defects_against_plain_rules(spark, small_dir):
    lines = Tables(spark, small_dir).export_lines
    got = {(r.line_id, r.rule) for r in quality.find_export_defects(lines).collect()}
    want = set()
    for r in lines.collect():
        t = bytes(r.line).decode("latin-1")
        t = t[:-1] if t.endswith("\r") else t
        rules = {
            "no_leading_quote": t != "" and not t.startswith('"'),
            "lone_quote": t == '"',
            "backslash_field": t.endswith('"\\"'),
            "junk_code": re.search(r'(^|,)"[^0-9YV]"(,|$)', t) is not None,
            "stray_quote": re.search(r'[^,"]"[^,"]', t) is not None,
            "stray_quote_text": re.search(r"""[a-z0-9.';:!@#$%^&*()]"[a-z0-9.';:!@#$%^&*()]""", t) is not None,
        }
        want |= {(r.line_id, k) for k, v in rules.items() if v}
    assert got == want


def test_date_audit_counts_every_cell(spark, small_dir):
    out = jobs.date_parse_audit(spark, small_dir).collect()
    t = Tables(spark, small_dir)
    for table, cols in quality.DATE_COLUMNS.items():
        n = t.raw(table).count()
        for c in cols:
            assert sum(r.rows for r in out if r.table_name == table and r.column_name == c) == n
    rows = spark.table("invalid_dates").collect()
    assert len(rows) == sum(r.rows for r in out if r.format == "invalid")
    assert all(json.loads(r.row)[r.column_name] == r.value for r in rows)


def test_orphans_get_more_tasks_as_tables_grow(spark, small_dir, monkeypatch):
    raw = {name: Tables(spark, small_dir).raw(name) for name in EXPORT_TABLES}
    want = sorted(quality.orphan_records(raw).collect())
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 500)
    found = quality.orphan_records(raw)
    assert found.rdd.getNumPartitions() > 8
    assert sorted(found.collect()) == want and want
