-- Per risky type and label: rows and rows breaking the balance equations (NaN breaks, NULL does not).
WITH e AS (
  SELECT type, isFraud,
         (oldbalanceOrg - amount) - newbalanceOrig AS eo,
         (oldbalanceDest + amount) - newbalanceDest AS ed
  FROM txn_typed WHERE type IN ('CASH_OUT', 'TRANSFER')
)
SELECT type, isFraud, count(*) AS rows,
       count(*) FILTER (WHERE isnan(eo) OR eo <> 0) AS orig_error_rows,
       count(*) FILTER (WHERE isnan(ed) OR ed <> 0) AS dest_error_rows
FROM e GROUP BY type, isFraud
