-- Fraud rows per hour of day; total and mean rounded half up to cents.
WITH f AS (
  SELECT step % 24 AS hour_of_day, CAST(round(amount * 100) AS HUGEINT) AS cents FROM txn_typed WHERE isFraud = 1
)
SELECT hour_of_day, count(*) AS fraud_count,
       CAST(sum(cents) AS DOUBLE) / 100 AS total_fraud_amount,
       CASE WHEN count(cents) > 0 THEN CAST((2 * sum(cents) + count(cents)) // (2 * count(cents)) AS DOUBLE) / 100 END AS avg_fraud_amount
FROM f GROUP BY hour_of_day
ORDER BY fraud_count DESC, hour_of_day ASC NULLS FIRST
