-- Violations of the gold data tests: NULL user_id, and rule flags outside {0, 1}.
WITH gold AS (
  SELECT user_id, CASE WHEN txn_count > 20 AND avg_amount > 500 THEN 1 ELSE 0 END AS rule_risk_flag
  FROM account_rollups
)
SELECT 'not_null_user_id' AS test, CAST(NULL AS VARCHAR) AS value, count(*) AS failures
FROM gold WHERE user_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'accepted_values_rule_risk_flag', CAST(rule_risk_flag AS VARCHAR), count(*)
FROM gold WHERE rule_risk_flag IS NOT NULL AND rule_risk_flag NOT IN (0, 1) GROUP BY rule_risk_flag
