-- Fraud rows per (type, hour of day): count and total rounded half up to cents.
WITH f AS (
  SELECT type, step % 24 AS hour_of_day, CAST(round(amount * 100) AS HUGEINT) AS cents FROM txn_typed WHERE isFraud = 1
)
SELECT type, hour_of_day, count(*) AS fraud_count, CAST(sum(cents) AS DOUBLE) / 100 AS total_fraud_amount
FROM f GROUP BY type, hour_of_day
ORDER BY type ASC NULLS FIRST, hour_of_day ASC NULLS FIRST
