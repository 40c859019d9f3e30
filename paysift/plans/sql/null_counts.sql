-- NULL count of every business column (NaN is not NULL).
SELECT count(*) FILTER (WHERE step IS NULL) AS step,
       count(*) FILTER (WHERE type IS NULL) AS type,
       count(*) FILTER (WHERE amount IS NULL) AS amount,
       count(*) FILTER (WHERE nameOrig IS NULL) AS nameOrig,
       count(*) FILTER (WHERE oldbalanceOrg IS NULL) AS oldbalanceOrg,
       count(*) FILTER (WHERE newbalanceOrig IS NULL) AS newbalanceOrig,
       count(*) FILTER (WHERE nameDest IS NULL) AS nameDest,
       count(*) FILTER (WHERE oldbalanceDest IS NULL) AS oldbalanceDest,
       count(*) FILTER (WHERE newbalanceDest IS NULL) AS newbalanceDest,
       count(*) FILTER (WHERE isFraud IS NULL) AS isFraud,
       count(*) FILTER (WHERE isFlaggedFraud IS NULL) AS isFlaggedFraud
FROM txn_typed
