-- Per-account summary from silver turned into gold rows.
WITH users AS (
  SELECT nameOrig AS user_id, count(*) AS txn_count,
         CAST(sum(CAST(amount AS DECIMAL(38,2))) AS DOUBLE) / count(amount) AS avg_amount,
         CAST(sum(isFraud) AS BIGINT) AS fraud_count
  FROM txn_typed GROUP BY nameOrig
)
SELECT user_id, txn_count, avg_amount, fraud_count,
       CASE WHEN txn_count > 20 AND avg_amount > 500 THEN 1 ELSE 0 END AS rule_risk_flag,
       CASE WHEN fraud_count > 0 THEN 1 ELSE 0 END AS label
FROM users
