"""DuckDB statements of what some jobs return, used to test them.

Each constant reads the raw tables as views named after them and states the
job's result independently of the Spark implementation.
"""

from __future__ import annotations

CHURN_SEGMENT_SQL = """
SELECT prediction_id, p_churn,
       CASE WHEN p_churn IS NULL OR isnan(p_churn) THEN NULL
            WHEN p_churn >= 0.7 THEN 'High' WHEN p_churn >= 0.4 THEN 'Mid' ELSE 'Low' END AS segment
FROM churn_predictions
"""

DEDUP_KEEP_LAST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY Customer_ID, Last_Expiration_Date ORDER BY record_id DESC) AS rn
  FROM policyholders) WHERE rn = 1
"""

BRIER_SCORE_SQL = """
SELECT model_name, split, avg(power(p_churn - Churn_Status, 2)) AS brier
FROM churn_predictions WHERE p_churn IS NOT NULL AND NOT isnan(p_churn)
GROUP BY model_name, split
"""

AUC_BINARY_SQL = """
WITH r AS (SELECT model_name, split, p_churn AS s, Churn_Status AS y
           FROM churn_predictions WHERE p_churn IS NOT NULL AND NOT isnan(p_churn)),
pairs AS (
  SELECT p.model_name, p.split,
         sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0 END) AS num,
         count(*) AS pairs
  FROM r p JOIN r n ON p.model_name = n.model_name AND p.split = n.split AND p.y = 1 AND n.y <> 1
  GROUP BY 1, 2),
g AS (SELECT model_name, split, count(*) AS n FROM r GROUP BY 1, 2)
SELECT g.model_name, g.split, g.n, pairs.num / pairs.pairs AS auc
FROM g LEFT JOIN pairs USING (model_name, split)
"""

GENERATION_THROUGHPUT_SQL = """
SELECT model_name, count(*) AS n_responses, sum(token_count)::BIGINT AS total_tokens, sum(duration_s) AS total_seconds,
       CASE WHEN sum(duration_s) <> 0 THEN sum(token_count) / sum(duration_s) END AS tokens_per_second,
       count(*) FILTER (WHERE finish_reason = 'length') AS n_truncated
FROM llm_responses GROUP BY model_name
"""

SQL_BY_JOB = {
    "churn_segment": CHURN_SEGMENT_SQL,
    "dedup_keep_last": DEDUP_KEEP_LAST_SQL,
    "brier_score": BRIER_SCORE_SQL,
    "auc_binary": AUC_BINARY_SQL,
}


def _normalized(col: str) -> str:
    """DuckDB form of text normalisation: marks deleted, white-space runs to one space, trimmed."""
    from ..functions.text import INVISIBLE_MARKS, WHITESPACE_RUN
    marks = INVISIBLE_MARKS[1:-1]
    return (f"trim(regexp_replace(translate({col}, '{marks}', ''), '{WHITESPACE_RUN}', ' ', 'g'), ' ')")


def _standardized(col: str) -> str:
    from ..functions.text import NULL_TOKENS, SENTINEL_TOKENS
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS + SENTINEL_TOKENS)
    n = _normalized(col)
    return f"CASE WHEN {n} IN ({tokens}) THEN NULL ELSE {n} END"


def _label(col: str) -> str:
    s = _standardized(col)
    d = f"TRY_CAST(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN {s} END AS DOUBLE)"
    return f"CASE WHEN {d} = floor({d}) AND {d} BETWEEN 1 AND 10 THEN CAST({d} AS TINYINT) END"


LABEL_VALUES_SQL = f"""
SELECT {_label('risk_score')} AS target_risk_class, count(*) AS n FROM policy_raw GROUP BY 1
"""

SEGMENT_RISK_DISCOUNT_SUMMARY_SQL = f"""
WITH cust AS (
  SELECT Customer_ID AS customer_id, CASE WHEN isnan(p_churn) THEN NULL ELSE p_churn END AS p
  FROM (SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY prediction_id DESC) AS rn
        FROM churn_predictions WHERE model_name = 'churn_boost_a') WHERE rn = 1),
pol AS (
  SELECT customer_id, received_at, policy_id, {_label('risk_score')} AS label, {_standardized('col_44')} AS coverage
  FROM policy_raw),
risk AS (
  SELECT customer_id, label FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY received_at DESC, policy_id DESC, label DESC, coverage DESC NULLS LAST) AS rn
    FROM pol WHERE label IS NOT NULL AND customer_id IS NOT NULL) WHERE rn = 1),
joined AS (
  SELECT CASE WHEN p IS NULL THEN NULL WHEN p >= 0.7 THEN 'High' WHEN p >= 0.4 THEN 'Mid' ELSE 'Low' END AS segment,
         CASE WHEN label IS NULL THEN NULL WHEN label <= 3 THEN 'Low' WHEN label <= 7 THEN 'Medium' ELSE 'High' END AS risk_level,
         p, label
  FROM cust LEFT JOIN risk USING (customer_id))
SELECT segment, risk_level, count(*) AS n_customers, avg(p) AS avg_p_churn,
       CAST(max(CASE WHEN label IS NULL OR label <= 7 THEN 10 ELSE 6 END) AS INTEGER) AS max_discount_pct
FROM joined GROUP BY segment, risk_level
"""

SQL_BY_JOB["label_values"] = LABEL_VALUES_SQL
SQL_BY_JOB["segment_risk_discount_summary"] = SEGMENT_RISK_DISCOUNT_SUMMARY_SQL
