-- Fraud rows per simulated day of week (steps 1 to 23 are day 0).
WITH f AS (
  SELECT (step // 24) % 7 AS day_of_week, CAST(round(amount * 100) AS HUGEINT) AS cents FROM txn_typed WHERE isFraud = 1
)
SELECT day_of_week, count(*) AS fraud_count, CAST(sum(cents) AS DOUBLE) / 100 AS total_fraud_amount
FROM f GROUP BY day_of_week
ORDER BY day_of_week ASC NULLS FIRST
