-- Sender counts and amounts over the previous 1 and 24 hours (own step excluded).
WITH r AS (
  SELECT * FROM txn_typed WHERE type IN ('CASH_OUT', 'TRANSFER')
), b AS (
  SELECT txn_id,
         count(*) OVER w1 AS c1, coalesce(sum(CAST(amount AS DECIMAL(38,2))) OVER w1, 0) AS s1,
         count(*) OVER w24 AS c24, coalesce(sum(CAST(amount AS DECIMAL(38,2))) OVER w24, 0) AS s24
  FROM r WHERE step IS NOT NULL
  WINDOW w1 AS (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING),
         w24 AS (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT r.txn_id, coalesce(b.c1, 0) AS orig_tx_count_1h, CAST(coalesce(b.s1, 0) AS DOUBLE) AS orig_amount_sum_1h,
       coalesce(b.c24, 0) AS orig_tx_count_24h, CAST(coalesce(b.s24, 0) AS DOUBLE) AS orig_amount_sum_24h
FROM r LEFT JOIN b USING (txn_id)
