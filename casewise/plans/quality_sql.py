"""Reference SQL (DuckDB dialect) for the data-quality jobs, over the raw exports as views."""

from __future__ import annotations

from casewise.plans.sql_text import loaded

# Case numbers that are NULL or on more than one row.
CASE_KEY_VIOLATIONS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM case_files GROUP BY ALL),
k AS (SELECT cas_file_number, sum(n) AS rows, count(*) AS versions FROM v GROUP BY cas_file_number)
SELECT cas_file_number, CAST(rows AS BIGINT) AS rows, versions,
  CASE WHEN cas_file_number IS NULL THEN 'null key' WHEN versions = 1 THEN 'repeated row' ELSE 'conflicting versions' END
    AS kind
FROM k WHERE cas_file_number IS NULL OR rows > 1"""

# One-character junk in three flag columns blanked.
BLANK_JUNK_FIELDS_SQL = """
SELECT cas_file_number,
  CASE WHEN length(cas_orig_tc_atd) = 1 AND NOT regexp_full_match(cas_orig_tc_atd, '[0-9YV]') THEN '' ELSE cas_orig_tc_atd END
    AS cas_orig_tc_atd,
  CASE WHEN length(cas_tc_atd) = 1 AND NOT regexp_full_match(cas_tc_atd, '[0-9YV]') THEN '' ELSE cas_tc_atd END AS cas_tc_atd,
  CASE WHEN length(cas_sci) = 1 AND NOT regexp_full_match(cas_sci, '[0-9YV]') THEN '' ELSE cas_sci END AS cas_sci,
  cas_case_status
FROM case_files"""

_REFS = (
    ("dispositions", "dsp_file_number", "case_files", "cas_file_number"),
    ("sentences", "snt_file_number", "case_files", "cas_file_number"),
    ("case_events", "evt_file_number", "case_files", "cas_file_number"),
    ("case_results", "res_file_number", "case_files", "cas_file_number"),
    ("addresses", "adr_file_number", "case_files", "cas_file_number"),
    ("addresses", "adr_nameid", "name_records", "nam_nameid"),
    ("case_files", "cas_clientid", "name_records", "nam_nameid"),
    ("case_files", "cas_aliasid", "name_records", "nam_nameid"),
)

# References with no parent row.
ORPHAN_RECORDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{col}' AS column_name, {col} AS value, count(*) AS rows FROM {table}
WHERE {col} IS NOT NULL AND {col} NOT IN ('', ' ', '00000000')
  AND {col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)
GROUP BY {col}"""
    for table, col, parent, key in _REFS
)

# Trial-log entries matching no case identifier.
UNMATCHED_TRIALS_SQL = f"""
WITH tl AS ({loaded('trial_list')}), cf AS ({loaded('case_files')})
SELECT indictment, docket, count(*) AS rows FROM tl
WHERE NOT coalesce(indictment IN (SELECT cas_indictment FROM cf WHERE cas_indictment IS NOT NULL), false)
  AND NOT coalesce(docket IN (SELECT cas_docket FROM cf WHERE cas_docket IS NOT NULL), false)
GROUP BY indictment, docket"""
