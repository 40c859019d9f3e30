-- Per numeric column: exact lower quartiles (NaN largest), IQR fences, outliers strictly outside.
WITH long AS (
  SELECT 'step' AS col, 0 AS pos, CAST(step AS DOUBLE) AS v FROM txn_typed
  UNION ALL SELECT 'amount' AS col, 1 AS pos, CAST(amount AS DOUBLE) AS v FROM txn_typed
  UNION ALL SELECT 'oldbalanceOrg' AS col, 2 AS pos, CAST(oldbalanceOrg AS DOUBLE) AS v FROM txn_typed
  UNION ALL SELECT 'newbalanceOrig' AS col, 3 AS pos, CAST(newbalanceOrig AS DOUBLE) AS v FROM txn_typed
  UNION ALL SELECT 'oldbalanceDest' AS col, 4 AS pos, CAST(oldbalanceDest AS DOUBLE) AS v FROM txn_typed
  UNION ALL SELECT 'newbalanceDest' AS col, 5 AS pos, CAST(newbalanceDest AS DOUBLE) AS v FROM txn_typed
  UNION ALL SELECT 'isFraud' AS col, 6 AS pos, CAST(isFraud AS DOUBLE) AS v FROM txn_typed
  UNION ALL SELECT 'isFlaggedFraud' AS col, 7 AS pos, CAST(isFlaggedFraud AS DOUBLE) AS v FROM txn_typed
), ranked AS (
  SELECT col, v, count(*) OVER (PARTITION BY col) AS n,
         row_number() OVER (PARTITION BY col ORDER BY v) AS rn
  FROM long WHERE v IS NOT NULL
), q AS (
  SELECT col, min(v) FILTER (WHERE rn >= 0.25 * n) AS q1, min(v) FILTER (WHERE rn >= 0.75 * n) AS q3
  FROM ranked GROUP BY col
), cols AS (
  SELECT DISTINCT col, pos FROM long
), fences AS (
  SELECT c.col, c.pos, coalesce(q.q1, 0.0) AS q1, coalesce(q.q3, 0.0) AS q3
  FROM cols c LEFT JOIN q ON c.col = q.col
), f2 AS (
  SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM fences
), total AS (
  SELECT count(*) AS n FROM txn_typed
)
SELECT f2.col AS "column", q1, q3, iqr, lo AS lower_bound, hi AS upper_bound,
       CAST(count(l.v) FILTER (WHERE l.v < lo OR l.v > hi) AS DOUBLE) AS outlier_count,
       CASE WHEN total.n > 0 THEN 100.0 * count(l.v) FILTER (WHERE l.v < lo OR l.v > hi) / total.n ELSE 0.0 END AS percentage
FROM f2 CROSS JOIN total LEFT JOIN long l ON l.col = f2.col
GROUP BY f2.col, f2.pos, q1, q3, iqr, lo, hi, total.n
ORDER BY f2.pos
