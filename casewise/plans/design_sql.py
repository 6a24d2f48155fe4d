"""Reference SQL (DuckDB dialect) for the person-level frame and the response analyses."""

from __future__ import annotations

from casewise.plans.sql_text import loaded

# One row per person of the cleaned frame, represented by their latest case.

# Response rate and verdict per wave.
RESPONSE_RATE_SQL = """
WITH p AS (SELECT wave, person_id, max(responded) AS r FROM survey_responses GROUP BY 1, 2)
SELECT wave, count(*) AS mailed, count(*) FILTER (WHERE r = 1) AS responded,
  count(*) FILTER (WHERE r = 1) / count(*) AS rate,
  CASE WHEN count(*) FILTER (WHERE r = 1) / count(*) <= 0.6 THEN 'stop'
       WHEN count(*) FILTER (WHERE r = 1) / count(*) < 0.8 THEN 'check bias' ELSE 'good' END AS verdict
FROM p GROUP BY wave"""

_FIRST_RESPONDED = """
f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wave, person_id ORDER BY response_id) AS rn
                 FROM survey_responses WHERE responded = 1) WHERE rn = 1
),
l AS (""" + " UNION ALL ".join(f"SELECT wave, 'q{i}' AS question, q{i} AS answer FROM f" for i in range(1, 9)) + ")"

# Answer distribution per wave and question, all five values.
ANSWER_DISTRIBUTION_SQL = "WITH " + _FIRST_RESPONDED + """,
g AS (SELECT w.wave, q.question, a.answer FROM (SELECT DISTINCT wave FROM survey_responses) w,
      (SELECT DISTINCT question FROM l) q, (SELECT unnest([1, 2, 3, 4, 5]) AS answer) a),
c AS (SELECT wave, question, answer, count(*) AS n FROM l WHERE answer IS NOT NULL GROUP BY ALL),
t AS (SELECT wave, question, count(*) AS answered FROM l WHERE answer IS NOT NULL GROUP BY ALL)
SELECT g.wave, g.question, CAST(g.answer AS INTEGER) AS answer, coalesce(c.n, 0) AS count,
  coalesce(t.answered, 0) AS answered, CASE WHEN coalesce(t.answered, 0) > 0 THEN coalesce(c.n, 0) / t.answered END AS share
FROM g LEFT JOIN c USING (wave, question, answer) LEFT JOIN t USING (wave, question)"""

# First-round against follow-up respondents, question by question.
NONRESPONSE_CHECK_SQL = """
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person_id, wave ORDER BY response_id) AS rn FROM survey_responses)
  WHERE rn = 1 AND responded = 1
),
l AS (""" + " UNION ALL ".join(f"SELECT follow_up, 'q{i}' AS question, CAST(q{i} AS DOUBLE) AS a FROM f" for i in range(1, 9)) + """),
s AS (
  SELECT question,
    count(a) FILTER (WHERE NOT follow_up) AS resp_n, avg(a) FILTER (WHERE NOT follow_up) AS resp_mean,
    var_samp(a) FILTER (WHERE NOT follow_up) AS resp_var,
    count(a) FILTER (WHERE follow_up) AS follow_n, avg(a) FILTER (WHERE follow_up) AS follow_mean,
    var_samp(a) FILTER (WHERE follow_up) AS follow_var
  FROM l GROUP BY question
)
SELECT question, resp_n, resp_mean, CASE WHEN resp_n >= 2 THEN resp_var END AS resp_var,
  follow_n, follow_mean, CASE WHEN follow_n >= 2 THEN follow_var END AS follow_var, follow_mean - resp_mean AS difference
FROM s"""

# Stratum-weighted answer means of wave-3 respondents.

_PAIRS = (("q1", "q2"), ("q1", "q3"), ("q2", "q4"), ("q3", "q5"), ("q5", "q6"), ("q7", "q8"))

# Pearson correlations of stated question pairs over each person's first returned form.
RESPONSE_CORRELATIONS_SQL = """
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY response_id) AS rn
                 FROM survey_responses WHERE responded = 1) WHERE rn = 1
)
""" + "\nUNION ALL\n".join(
    f"""SELECT '{x}' AS x, '{y}' AS y, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_samp({x}) > 0 AND var_samp({y}) > 0 THEN corr({x}, {y}) END AS r
FROM f WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""
    for x, y in _PAIRS
)
