-- Per transfer: the receiver's next cash-out by step, then id.
WITH transfers AS (SELECT row_number() OVER () AS line, * FROM txn_typed WHERE type = 'TRANSFER'),
pairs AS (
  SELECT t.line, t.txn_id, t.step, c.txn_id AS cash_out_txn_id, c.step AS cash_out_step, c.amount AS cash_out_amount,
         row_number() OVER (PARTITION BY t.line ORDER BY c.step, c.txn_id, c.amount NULLS FIRST) AS place
  FROM transfers t LEFT JOIN txn_typed c
    ON c.type = 'CASH_OUT' AND c.nameOrig = t.nameDest
   AND (c.step > t.step OR (c.step = t.step AND c.txn_id > t.txn_id))
)
SELECT txn_id, cash_out_txn_id, cash_out_step - step AS hours_to_cash_out, cash_out_amount FROM pairs WHERE place = 1
