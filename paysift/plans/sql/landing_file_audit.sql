-- Per landing file: arrival, transactions it brought first, repeats, parse failures and largest delay.
WITH numbered AS (SELECT *, row_number() OVER () AS line FROM txn_raw),
t AS (
SELECT
  CASE WHEN regexp_full_match(step, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(step AS INTEGER) END AS step,
  trim(type, ' ') AS type,
  TRY_CAST(amount AS DOUBLE) AS amount,
  trim(nameOrig, ' ') AS nameOrig,
  TRY_CAST(oldbalanceOrg AS DOUBLE) AS oldbalanceOrg,
  TRY_CAST(newbalanceOrig AS DOUBLE) AS newbalanceOrig,
  trim(nameDest, ' ') AS nameDest,
  TRY_CAST(oldbalanceDest AS DOUBLE) AS oldbalanceDest,
  TRY_CAST(newbalanceDest AS DOUBLE) AS newbalanceDest,
  CASE WHEN regexp_full_match(isFraud, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(isFraud AS INTEGER) END AS isFraud,
  CASE WHEN regexp_full_match(isFlaggedFraud, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(isFlaggedFraud AS INTEGER) END AS isFlaggedFraud,
  line, src_file, landed_at
FROM numbered
),
lines AS (
  SELECT t.*, ((r.step IS NOT NULL AND t.step IS NULL)
    OR (r.amount IS NOT NULL AND t.amount IS NULL)
    OR (r.oldbalanceOrg IS NOT NULL AND t.oldbalanceOrg IS NULL)
    OR (r.newbalanceOrig IS NOT NULL AND t.newbalanceOrig IS NULL)
    OR (r.oldbalanceDest IS NOT NULL AND t.oldbalanceDest IS NULL)
    OR (r.newbalanceDest IS NOT NULL AND t.newbalanceDest IS NULL)
    OR (r.isFraud IS NOT NULL AND t.isFraud IS NULL)
    OR (r.isFlaggedFraud IS NOT NULL AND t.isFlaggedFraud IS NULL)) AS failed
  FROM t JOIN numbered r USING (line)
),
ranked AS (
  SELECT src_file, row_number() OVER (PARTITION BY step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud ORDER BY landed_at, src_file) AS place FROM lines
),
firsts AS (SELECT src_file, count(*) AS n FROM ranked WHERE place = 1 GROUP BY src_file)
SELECT l.src_file, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at, count(*) AS lines,
       coalesce(any_value(f.n), 0) AS new_transactions, count(*) - coalesce(any_value(f.n), 0) AS repeated_lines,
       count(*) FILTER (WHERE failed) AS failed_lines,
       max(CAST(floor((epoch_us(landed_at) - epoch_us(TIMESTAMP '2026-03-01') - (step - 1) * 3600000000::BIGINT) / 3600000000) AS BIGINT)) AS max_delay_hours
FROM lines l LEFT JOIN firsts f ON l.src_file IS NOT DISTINCT FROM f.src_file
GROUP BY l.src_file
