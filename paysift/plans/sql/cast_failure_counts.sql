-- Per numeric raw column: empty values, text that fails to parse, and NaN.
SELECT 'step' AS "column", count(*) FILTER (WHERE step IS NULL) AS raw_nulls, count(*) FILTER (WHERE step IS NOT NULL AND (CASE WHEN regexp_full_match(step, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(step AS INTEGER) END) IS NULL) AS cast_failures, CAST(0 AS BIGINT) AS nan_values FROM txn_raw
UNION ALL
SELECT 'amount' AS "column", count(*) FILTER (WHERE amount IS NULL) AS raw_nulls, count(*) FILTER (WHERE amount IS NOT NULL AND (TRY_CAST(amount AS DOUBLE)) IS NULL) AS cast_failures, CAST(count(*) FILTER (WHERE isnan(TRY_CAST(amount AS DOUBLE))) AS BIGINT) AS nan_values FROM txn_raw
UNION ALL
SELECT 'oldbalanceOrg' AS "column", count(*) FILTER (WHERE oldbalanceOrg IS NULL) AS raw_nulls, count(*) FILTER (WHERE oldbalanceOrg IS NOT NULL AND (TRY_CAST(oldbalanceOrg AS DOUBLE)) IS NULL) AS cast_failures, CAST(count(*) FILTER (WHERE isnan(TRY_CAST(oldbalanceOrg AS DOUBLE))) AS BIGINT) AS nan_values FROM txn_raw
UNION ALL
SELECT 'newbalanceOrig' AS "column", count(*) FILTER (WHERE newbalanceOrig IS NULL) AS raw_nulls, count(*) FILTER (WHERE newbalanceOrig IS NOT NULL AND (TRY_CAST(newbalanceOrig AS DOUBLE)) IS NULL) AS cast_failures, CAST(count(*) FILTER (WHERE isnan(TRY_CAST(newbalanceOrig AS DOUBLE))) AS BIGINT) AS nan_values FROM txn_raw
UNION ALL
SELECT 'oldbalanceDest' AS "column", count(*) FILTER (WHERE oldbalanceDest IS NULL) AS raw_nulls, count(*) FILTER (WHERE oldbalanceDest IS NOT NULL AND (TRY_CAST(oldbalanceDest AS DOUBLE)) IS NULL) AS cast_failures, CAST(count(*) FILTER (WHERE isnan(TRY_CAST(oldbalanceDest AS DOUBLE))) AS BIGINT) AS nan_values FROM txn_raw
UNION ALL
SELECT 'newbalanceDest' AS "column", count(*) FILTER (WHERE newbalanceDest IS NULL) AS raw_nulls, count(*) FILTER (WHERE newbalanceDest IS NOT NULL AND (TRY_CAST(newbalanceDest AS DOUBLE)) IS NULL) AS cast_failures, CAST(count(*) FILTER (WHERE isnan(TRY_CAST(newbalanceDest AS DOUBLE))) AS BIGINT) AS nan_values FROM txn_raw
UNION ALL
SELECT 'isFraud' AS "column", count(*) FILTER (WHERE isFraud IS NULL) AS raw_nulls, count(*) FILTER (WHERE isFraud IS NOT NULL AND (CASE WHEN regexp_full_match(isFraud, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(isFraud AS INTEGER) END) IS NULL) AS cast_failures, CAST(0 AS BIGINT) AS nan_values FROM txn_raw
UNION ALL
SELECT 'isFlaggedFraud' AS "column", count(*) FILTER (WHERE isFlaggedFraud IS NULL) AS raw_nulls, count(*) FILTER (WHERE isFlaggedFraud IS NOT NULL AND (CASE WHEN regexp_full_match(isFlaggedFraud, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(isFlaggedFraud AS INTEGER) END) IS NULL) AS cast_failures, CAST(0 AS BIGINT) AS nan_values FROM txn_raw
