"""Reference SQL (DuckDB dialect) for the cohort reports, over the raw exports as views."""

from __future__ import annotations

from casewise.config import MENTAL_HEALTH_CODES, TRANSFER_CODES
from casewise.plans.sql_text import loaded, parsed_date, sql_list

# Why each distinct case row is or is not eligible (2019-07-01, six months).

# Closed cases per closing month and case type, with mean duration.
MONTHLY_CLOSURES_SQL = f"""
WITH cf AS ({loaded('case_files')}),
r AS (
  SELECT DISTINCT * FROM cf
),
d AS (
  SELECT cas_file_number, cas_case_detail AS case_type, {parsed_date('cas_open_date')} AS o,
    {parsed_date('cas_closed_date')} AS c
  FROM r WHERE cas_case_status = 'C'
)
SELECT CAST(date_trunc('month', c) AS DATE) AS month, case_type, count(DISTINCT cas_file_number) AS cases,
  avg(c - o) AS mean_days
FROM d WHERE c IS NOT NULL
GROUP BY 1, 2"""

# Per person: cases, open cases, dates, mental-health and transfer history, client records.
PERSON_CASE_HISTORY_SQL = f"""
WITH cf AS ({loaded('case_files')}),
dp AS ({loaded('dispositions')}),
mh AS (SELECT DISTINCT dsp_file_number FROM dp WHERE dsp_action IN ({sql_list(MENTAL_HEALTH_CODES)})),
trf AS (SELECT DISTINCT dsp_file_number FROM dp WHERE dsp_action IN ({sql_list(TRANSFER_CODES)}))
SELECT cas_aliasid,
  count(DISTINCT cas_file_number) AS cases,
  count(DISTINCT CASE WHEN cas_case_status IS NOT NULL AND cas_case_status <> 'C' THEN cas_file_number END) AS open_cases,
  min({parsed_date('cas_open_date')}) AS first_open,
  max({parsed_date('cas_closed_date')}) AS last_close,
  max(CASE WHEN cas_file_number IN (SELECT dsp_file_number FROM mh) THEN 1 ELSE 0 END) AS flagged,
  count(DISTINCT CASE WHEN cas_file_number IN (SELECT dsp_file_number FROM trf) THEN cas_file_number END)
    AS transferred_cases,
  count(DISTINCT cas_clientid) AS client_records
FROM cf WHERE cas_aliasid IS NOT NULL
GROUP BY cas_aliasid"""

# Cases, closed and eligible cases per attorney (2019-07-01, six months).

# Sentence types by case type, counting sentenced cases.
SENTENCE_OUTCOMES_BY_TYPE_SQL = f"""
WITH cf AS ({loaded('case_files')}),
sn AS ({loaded('sentences')}),
j AS (
  SELECT DISTINCT cf.cas_file_number, cf.cas_case_detail AS case_type, sn.snt_type
  FROM cf JOIN sn ON cf.cas_file_number = sn.snt_file_number
),
tot AS (SELECT case_type, count(DISTINCT cas_file_number) AS n FROM j GROUP BY 1)
SELECT j.case_type, j.snt_type, count(DISTINCT j.cas_file_number) AS cases,
  count(DISTINCT j.cas_file_number) / max(tot.n) AS share
FROM j JOIN tot ON j.case_type IS NOT DISTINCT FROM tot.case_type
GROUP BY j.case_type, j.snt_type"""

# How closed cases ended, per case type.
DISPOSITION_OUTCOME_MIX_SQL = f"""
WITH cf AS ({loaded('case_files')}),
dp AS ({loaded('dispositions')}),
closed AS (SELECT DISTINCT cas_file_number, cas_case_detail AS case_type FROM cf WHERE cas_case_status = 'C'),
fl AS (
  SELECT dsp_file_number,
    min(CASE WHEN dsp_action IS NULL THEN NULL WHEN dsp_action IN ('ACD', 'MACD', 'FACD') THEN 1 ELSE 0 END) AS only_acd,
    min(CASE WHEN dsp_action IS NULL THEN NULL WHEN starts_with(dsp_action, 'DIS') THEN 1 ELSE 0 END) AS dismissed,
    max(CASE WHEN dsp_action IS NOT NULL THEN 1 ELSE 0 END) AS has_action,
    max(CASE WHEN dsp_action IN ({sql_list(TRANSFER_CODES)}) THEN 1 ELSE 0 END) AS transferred,
    max(CASE WHEN dsp_action IN ({sql_list(MENTAL_HEALTH_CODES)}) THEN 1 ELSE 0 END) AS mental_health
  FROM dp GROUP BY dsp_file_number
)
SELECT case_type, count(*) AS cases,
  count(*) FILTER (WHERE only_acd = 1) AS only_acd_cases,
  count(*) FILTER (WHERE dismissed = 1) AS dismissed_cases,
  count(*) FILTER (WHERE coalesce(has_action, 0) = 0) AS no_outcome,
  count(*) FILTER (WHERE transferred = 1) AS transferred,
  count(*) FILTER (WHERE mental_health = 1) AS mental_health
FROM closed LEFT JOIN fl ON closed.cas_file_number = fl.dsp_file_number
GROUP BY case_type"""
