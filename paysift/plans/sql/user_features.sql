-- Per sending account: rows, exact total and mean amount, frauds.
SELECT nameOrig AS user_id, count(*) AS txn_count,
       CAST(sum(CAST(amount AS DECIMAL(38,2))) AS DOUBLE) AS total_amount,
       CAST(sum(CAST(amount AS DECIMAL(38,2))) AS DOUBLE) / count(amount) AS avg_amount,
       CAST(sum(isFraud) AS BIGINT) AS fraud_count
FROM txn_typed GROUP BY nameOrig
