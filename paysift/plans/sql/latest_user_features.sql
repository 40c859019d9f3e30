-- One row per account: latest computed_at, then larger txn_count, then larger total_amount (NULL lowest).
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id
    ORDER BY computed_at DESC NULLS LAST, txn_count DESC NULLS LAST, total_amount DESC NULLS LAST,
             avg_amount DESC NULLS LAST, fraud_count DESC NULLS LAST) AS rn
  FROM account_rollups WHERE user_id IS NOT NULL
)
SELECT user_id, txn_count, total_amount, avg_amount, fraud_count, computed_at FROM ranked WHERE rn = 1
