-- Fraud rows per step: exact total and mean amount, busiest first.
WITH f AS (
  SELECT step, CAST(round(amount * 100) AS HUGEINT) AS cents FROM txn_typed WHERE isFraud = 1
)
SELECT step, count(*) AS fraud_count, CAST(sum(cents) AS DOUBLE) / 100 AS total_fraud_amount,
       CAST(sum(cents) AS DOUBLE) / 100 / count(cents) AS avg_fraud_amount
FROM f GROUP BY step
ORDER BY fraud_count DESC, step ASC NULLS FIRST
