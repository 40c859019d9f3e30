-- Sender history: earlier risky rows overall and in the previous 24 hours.
WITH r AS (
  SELECT * FROM txn_typed WHERE type IN ('CASH_OUT', 'TRANSFER')
), h AS (
  SELECT txn_id, count(*) OVER wp AS c, coalesce(sum(CAST(amount AS DECIMAL(38,2))) OVER wp, 0) AS s FROM r
  WINDOW wp AS (PARTITION BY nameOrig ORDER BY step ASC NULLS FIRST, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), b AS (
  SELECT txn_id, count(*) OVER w24 AS c24, coalesce(sum(CAST(amount AS DECIMAL(38,2))) OVER w24, 0) AS s24
  FROM r WHERE step IS NOT NULL
  WINDOW w24 AS (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT h.txn_id, h.c AS orig_count_past, CAST(h.s AS DOUBLE) AS orig_sum_amount_past,
       coalesce(b.c24, 0) AS orig_tx_count_24h, CAST(coalesce(b.s24, 0) AS DOUBLE) AS orig_amount_sum_24h
FROM h LEFT JOIN b USING (txn_id)
