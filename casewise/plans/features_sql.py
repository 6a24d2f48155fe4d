"""Reference SQL (DuckDB dialect) for the per-case feature jobs, over the raw exports as views."""

from __future__ import annotations

from casewise.config import MENTAL_HEALTH_CODES
from casewise.plans.sql_text import loaded, parsed_date, sql_list

# Appearances, first-appearance disposal and same-day cases per eligible case.

# Earlier cases of the same person for every (case, person).
PRIOR_CASE_COUNT_SQL = f"""
WITH cf AS ({loaded('case_files')}),
u AS (
  SELECT cas_file_number, cas_aliasid, min({parsed_date('cas_open_date')}) AS case_open_date
  FROM cf WHERE cas_aliasid IS NOT NULL GROUP BY 1, 2
)
SELECT cas_file_number, cas_aliasid, case_open_date,
  (SELECT count(*) FROM u o WHERE o.cas_aliasid = u.cas_aliasid AND o.case_open_date < u.case_open_date) AS prior_cases,
  CASE WHEN (SELECT count(*) FROM u o WHERE o.cas_aliasid = u.cas_aliasid AND o.case_open_date < u.case_open_date) = 0
       THEN 1 ELSE 0 END AS first_case
FROM u WHERE case_open_date IS NOT NULL"""

_LENGTH = r"^(?:[0-9]+-)?([0-9]+) ?(DAYS?|MOS?|MONTHS?|YRS?|YEARS?)$"

# Custody kind, latest release and custody on 2019-07-01 per sentenced case.
INCARCERATION_STATUS_SQL = f"""
WITH sn AS ({loaded('sentences')}),
p AS (
  SELECT snt_file_number, snt_type IN ('JAIL', 'JAIL&PROB') AS jailed,
    {parsed_date('snt_date', ('yyyy-MM-dd', 'yyyyMMdd', 'M/d/yyyy'))} AS s,
    upper(trim(snt_length)) AS l
  FROM sn
),
q AS (
  SELECT *, CASE WHEN regexp_full_match(l, '{_LENGTH}') THEN CAST(regexp_extract(l, '{_LENGTH}', 1) AS INTEGER) END AS n,
    left(regexp_extract(l, '{_LENGTH}', 2), 1) AS u
  FROM p
),
r AS (
  SELECT *, CASE WHEN jailed THEN CAST(CASE u WHEN 'D' THEN s + to_days(n) WHEN 'M' THEN s + to_months(n)
                                     WHEN 'Y' THEN s + to_months(12 * n) END AS DATE) END AS rel
  FROM q
),
k AS (
  SELECT snt_file_number, rel,
    CASE WHEN jailed IS NULL OR NOT jailed THEN 0 WHEN rel IS NULL THEN 1
         WHEN rel > CAST(s + INTERVAL 12 MONTH AS DATE) THEN 3 ELSE 2 END AS rk
  FROM r
)
SELECT snt_file_number, ['none', 'unknown', 'local', 'upstate'][max(rk) + 1] AS custody, max(rel) AS release_date,
  CASE WHEN max(rel) > DATE '2019-07-01' THEN 1 ELSE 0 END AS in_custody
FROM k GROUP BY snt_file_number"""

# Bail and referral indicators per eligible case.

# Eligible cases with no ACD (6 months) or conditional discharge (12 months) running on 2019-07-01.

# Cases sharing a person with a case that had a mental-health outcome.
CASES_OF_FLAGGED_SQL = f"""
WITH cf AS ({loaded('case_files')}),
dp AS ({loaded('dispositions')}),
k AS (
  SELECT DISTINCT cas_aliasid FROM cf
  WHERE cas_aliasid IS NOT NULL
    AND cas_file_number IN (SELECT dsp_file_number FROM dp WHERE dsp_action IN ({sql_list(MENTAL_HEALTH_CODES)}))
)
SELECT DISTINCT 'cas_aliasid' AS key_used, cas_file_number, cas_clientid, cas_aliasid
FROM cf WHERE cas_aliasid IN (SELECT cas_aliasid FROM k)"""

# Cases of flagged clients, by person link and by client-record link.
COMPARE_LINKAGE_SQL = f"""
WITH cf AS ({loaded('case_files')}),
dp AS ({loaded('dispositions')}),
fl AS (SELECT * FROM cf WHERE cas_file_number IN (
  SELECT dsp_file_number FROM dp WHERE dsp_action IN ({sql_list(MENTAL_HEALTH_CODES)}))),
ids AS (SELECT DISTINCT cas_clientid, cas_aliasid, cas_file_number FROM cf),
m AS (
  SELECT *,
    CASE WHEN cas_aliasid IN (SELECT cas_aliasid FROM fl WHERE cas_aliasid IS NOT NULL) THEN 1 ELSE 0 END AS alias_set,
    CASE WHEN cas_clientid IN (SELECT cas_clientid FROM fl WHERE cas_clientid IS NOT NULL) THEN 1 ELSE 0 END AS client_set
  FROM ids
)
SELECT * FROM m WHERE alias_set = 1 OR client_set = 1"""

# Age group, female and felony-indictment indicators per cleaned-frame row.

# Counts of what the frame cleaning dropped, moved and rewrote.
