-- Headline statistics; rate and mean rounded half up in integer arithmetic.
WITH a AS (
  SELECT count(*) AS n, sum(isFraud) AS f,
         sum(CAST(round(amount * 100) AS HUGEINT)) AS cents, count(amount) AS na,
         min(amount) AS mn, max(amount) AS mx, stddev_samp(amount) AS sd
  FROM txn_typed
), r AS (
  SELECT *, CASE WHEN n > 0 THEN (CAST(f AS HUGEINT) * 200000 + n) // (2 * n) END AS milli FROM a
), t AS (
  SELECT *, regexp_replace(CAST(milli // 1000 AS VARCHAR) || '.' || lpad(CAST(milli % 1000 AS VARCHAR), 3, '0'), '0+$', '') AS txt FROM r
)
SELECT CAST(n AS BIGINT) AS total_rows,
       CAST(f AS BIGINT) AS fraud_rows,
       CASE WHEN milli IS NOT NULL THEN (CASE WHEN txt LIKE '%.' THEN txt || '0' ELSE txt END) || ' %' END AS fraud_rate_percentage,
       CASE WHEN na > 0 THEN CAST((cents * 20 + na) // (2 * na) AS DOUBLE) / 1000 END AS avg_amount,
       mn AS min_amount, mx AS max_amount, round(sd, 3) AS std_amount
FROM t
