-- Periods of unchanged risk flag and fraud label per account.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, computed_at ORDER BY txn_count DESC NULLS LAST,
    total_amount DESC NULLS LAST, avg_amount DESC NULLS LAST, fraud_count DESC NULLS LAST) AS place
  FROM account_rollups WHERE user_id IS NOT NULL
),
flags AS (
  SELECT user_id, computed_at, CASE WHEN txn_count > 20 AND avg_amount > 500 THEN 1 ELSE 0 END AS flag,
         CASE WHEN fraud_count > 0 THEN 1 ELSE 0 END AS label
  FROM ranked WHERE place = 1
),
marked AS (
  SELECT *, lag(10 * flag + label) OVER (PARTITION BY user_id ORDER BY computed_at) AS before FROM flags
)
SELECT user_id, computed_at AS valid_from, lead(computed_at) OVER (PARTITION BY user_id ORDER BY computed_at) AS valid_to,
       flag AS rule_risk_flag, label
FROM marked WHERE before IS DISTINCT FROM 10 * flag + label
