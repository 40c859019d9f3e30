-- Per type: rows, frauds and exact mean amount, most fraud first.
SELECT type, count(*) AS total_count, CAST(sum(isFraud) AS BIGINT) AS fraud_count,
       CAST(sum(CAST(amount AS DECIMAL(38,2))) AS DOUBLE) / count(amount) AS mean_amount
FROM txn_typed
GROUP BY type
ORDER BY fraud_count DESC NULLS LAST, type ASC NULLS FIRST
