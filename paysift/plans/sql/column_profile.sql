-- Per column: type, exact distinct non-NULL values (NaN one value) and NULLs.
SELECT 'step' AS "column", 'int' AS data_type, count(DISTINCT step) AS distinct_count, count(*) FILTER (WHERE step IS NULL) AS null_count FROM txn_typed
UNION ALL
SELECT 'type' AS "column", 'string' AS data_type, count(DISTINCT type) AS distinct_count, count(*) FILTER (WHERE type IS NULL) AS null_count FROM txn_typed
UNION ALL
SELECT 'amount' AS "column", 'double' AS data_type, count(DISTINCT amount) AS distinct_count, count(*) FILTER (WHERE amount IS NULL) AS null_count FROM txn_typed
UNION ALL
SELECT 'nameOrig' AS "column", 'string' AS data_type, count(DISTINCT nameOrig) AS distinct_count, count(*) FILTER (WHERE nameOrig IS NULL) AS null_count FROM txn_typed
UNION ALL
SELECT 'oldbalanceOrg' AS "column", 'double' AS data_type, count(DISTINCT oldbalanceOrg) AS distinct_count, count(*) FILTER (WHERE oldbalanceOrg IS NULL) AS null_count FROM txn_typed
UNION ALL
SELECT 'newbalanceOrig' AS "column", 'double' AS data_type, count(DISTINCT newbalanceOrig) AS distinct_count, count(*) FILTER (WHERE newbalanceOrig IS NULL) AS null_count FROM txn_typed
UNION ALL
SELECT 'nameDest' AS "column", 'string' AS data_type, count(DISTINCT nameDest) AS distinct_count, count(*) FILTER (WHERE nameDest IS NULL) AS null_count FROM txn_typed
UNION ALL
SELECT 'oldbalanceDest' AS "column", 'double' AS data_type, count(DISTINCT oldbalanceDest) AS distinct_count, count(*) FILTER (WHERE oldbalanceDest IS NULL) AS null_count FROM txn_typed
UNION ALL
SELECT 'newbalanceDest' AS "column", 'double' AS data_type, count(DISTINCT newbalanceDest) AS distinct_count, count(*) FILTER (WHERE newbalanceDest IS NULL) AS null_count FROM txn_typed
UNION ALL
SELECT 'isFraud' AS "column", 'int' AS data_type, count(DISTINCT isFraud) AS distinct_count, count(*) FILTER (WHERE isFraud IS NULL) AS null_count FROM txn_typed
UNION ALL
SELECT 'isFlaggedFraud' AS "column", 'int' AS data_type, count(DISTINCT isFlaggedFraud) AS distinct_count, count(*) FILTER (WHERE isFlaggedFraud IS NULL) AS null_count FROM txn_typed
