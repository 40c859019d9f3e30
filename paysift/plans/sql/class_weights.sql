-- Training rows weighted so both classes weigh the same.
WITH f AS (
  SELECT txn_id, coalesce(step, 0) AS step, coalesce(isFraud, 0) AS isFraud FROM txn_typed WHERE type IN ('CASH_OUT', 'TRANSFER')
), k AS (
  SELECT step, count(*) AS c FROM f GROUP BY step
), cum AS (
  SELECT step, sum(c) OVER (ORDER BY step) AS cum, sum(c) OVER () AS n FROM k
), cut AS (
  SELECT min(step) AS c FROM cum WHERE cum >= 0.8 * n
), split AS (
  SELECT f.*, CASE WHEN f.step <= cut.c THEN 'train' ELSE 'test' END AS split FROM f CROSS JOIN cut
), counts AS (
  SELECT count(*) FILTER (WHERE isFraud = 0) AS neg, count(*) FILTER (WHERE isFraud = 1) AS pos FROM split WHERE split = 'train'
)
SELECT txn_id, isFraud,
       CASE WHEN isFraud = 1 AND pos > 0 THEN (CASE WHEN neg > 0 THEN neg ELSE 1 END) / pos ELSE 1.0 END AS weight
FROM split CROSS JOIN counts WHERE split = 'train'
