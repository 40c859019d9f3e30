-- Per label: counts, extremes, exact lower quartiles, exact mean and sample deviation.
WITH ranked AS (
  SELECT isFraud, amount,
         count(*) OVER (PARTITION BY isFraud) AS n,
         row_number() OVER (PARTITION BY isFraud ORDER BY amount) AS rn
  FROM txn_typed WHERE amount IS NOT NULL
), q AS (
  SELECT isFraud,
         min(amount) FILTER (WHERE rn >= 0.25 * n) AS q1,
         min(amount) FILTER (WHERE rn >= 0.50 * n) AS q2,
         min(amount) FILTER (WHERE rn >= 0.75 * n) AS q3
  FROM ranked GROUP BY isFraud
), s AS (
  SELECT isFraud, count(*) AS cnt, min(amount) AS mn, max(amount) AS mx,
         CAST(sum(CAST(amount AS DECIMAL(38,2))) AS DOUBLE) / count(amount) AS mean_amount,
         stddev_samp(amount) AS sd
  FROM txn_typed GROUP BY isFraud
)
SELECT s.isFraud, s.cnt AS count, s.mn AS min_amount, q.q1 AS q1_25pct, q.q2 AS median_50pct, q.q3 AS q3_75pct,
       s.mx AS max_amount, s.mean_amount, s.sd AS std_dev
FROM s LEFT JOIN q ON s.isFraud IS NOT DISTINCT FROM q.isFraud
