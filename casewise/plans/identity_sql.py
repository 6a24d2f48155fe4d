"""Reference SQL (DuckDB dialect) for the identity and address jobs, over the raw exports as views."""

from __future__ import annotations

from casewise.plans.sql_text import loaded, parsed_date

_ADDRESS_DATE = ("M/d/yyyy", "yyyyMMdd", "yyyy-MM-dd")

# Every person's name records collapsed into one demographic row.

# Current name, first known codes and state ids per person.
PERSON_IDENTITY_SQL = f"""
WITH nr AS ({loaded('name_records')}),
cf AS ({loaded('case_files')}),
rec AS (SELECT cas_clientid, max({parsed_date('cas_open_date')}) AS r FROM cf GROUP BY 1),
n AS (
  SELECT DISTINCT ON (nam_nameid, nam_alias_link) * FROM nr
),
x AS (SELECT n.*, rec.r, CAST(nam_nameid AS DECIMAL(38,0)) AS k FROM n LEFT JOIN rec ON rec.cas_clientid = n.nam_nameid),
cur AS (
  SELECT nam_alias_link, nam_first_name, nam_last_name,
    row_number() OVER (PARTITION BY nam_alias_link ORDER BY r DESC NULLS LAST, k, nam_nameid) AS rn
  FROM x
)
SELECT p.nam_alias_link AS person_id, cur.nam_first_name AS first_name, cur.nam_last_name AS last_name,
  (SELECT nam_interpreter FROM x WHERE x.nam_alias_link = p.nam_alias_link AND nam_interpreter IS NOT NULL ORDER BY k LIMIT 1) AS language,
  (SELECT nam_race FROM x WHERE x.nam_alias_link = p.nam_alias_link AND nam_race IS NOT NULL ORDER BY k LIMIT 1) AS race,
  (SELECT nam_ethnicity FROM x WHERE x.nam_alias_link = p.nam_alias_link AND nam_ethnicity IS NOT NULL ORDER BY k LIMIT 1) AS ethnicity,
  (SELECT nam_citizenship FROM x WHERE x.nam_alias_link = p.nam_alias_link AND nam_citizenship IS NOT NULL ORDER BY k LIMIT 1)
    AS citizenship,
  coalesce((SELECT list_sort(list(DISTINCT nam_nysid)) FROM x WHERE x.nam_alias_link = p.nam_alias_link
            AND nam_nysid IS NOT NULL), []) AS nysids
FROM (SELECT DISTINCT nam_alias_link FROM nr) p JOIN cur ON cur.nam_alias_link = p.nam_alias_link AND cur.rn = 1"""

# Pairs of persons sharing a normalised full name and birth date.
CANDIDATE_DUPLICATE_PEOPLE_SQL = f"""
WITH nr AS ({loaded('name_records')}),
i AS (
  SELECT DISTINCT nam_alias_link AS p,
    upper(regexp_replace(trim(nam_first_name || ' ' || nam_last_name), ' +', ' ', 'g')) AS nm,
    {parsed_date('nam_dob')} AS dob
  FROM nr WHERE nam_first_name IS NOT NULL AND nam_last_name IS NOT NULL
),
pairs AS (
  SELECT a.p AS person_a, b.p AS person_b, count(*) AS shared
  FROM i a JOIN i b ON a.nm = b.nm AND a.dob = b.dob AND a.p < b.p
  WHERE a.dob IS NOT NULL
  GROUP BY 1, 2
),
ny AS (SELECT DISTINCT nam_alias_link AS p, nam_nysid FROM nr WHERE nam_nysid IS NOT NULL)
SELECT person_a, person_b, shared,
  CASE WHEN EXISTS (SELECT 1 FROM ny a JOIN ny b ON a.nam_nysid = b.nam_nysid
                    WHERE a.p = person_a AND b.p = person_b) THEN 1 ELSE 0 END AS same_nysid
FROM pairs"""


def latest_address_ctes(with_names: bool = True) -> str:
    """CTE ``la`` (latest address per person); adds ``nr`` unless the caller has it."""
    names = f"nr AS ({loaded('name_records')}),\n" if with_names else ""
    return names + _LATEST_ADDRESS


_LATEST_ADDRESS = f"""
ad AS ({loaded('addresses')}),
own AS (SELECT DISTINCT nam_nameid, nam_alias_link FROM nr),
a AS (
  SELECT own.nam_alias_link AS person_id, ad.adr_nameid, ad.adr_file_number,
    {parsed_date('adr_date', _ADDRESS_DATE)} AS adr_date, adr_type, adr_street1, adr_street2, adr_city, adr_state,
    adr_zipcode, adr_ph_number
  FROM ad JOIN own ON own.nam_nameid = ad.adr_nameid
),
la AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY adr_date DESC NULLS LAST,
      CAST(adr_nameid AS DECIMAL(38,0)), CAST(adr_file_number AS DECIMAL(38,0)),
      adr_type NULLS FIRST, adr_street1 NULLS FIRST, adr_street2 NULLS FIRST, adr_city NULLS FIRST,
      adr_state NULLS FIRST, adr_zipcode NULLS FIRST, adr_ph_number NULLS FIRST) AS rn
    FROM a) WHERE rn = 1
)"""

# The latest address of every person.
LATEST_ADDRESS_SQL = "WITH " + latest_address_ctes() + "\nSELECT * FROM la"

# Eligible people (2019-07-01, six months) whose latest address can receive mail.
