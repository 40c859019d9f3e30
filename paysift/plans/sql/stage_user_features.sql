-- The five staged per-account columns, every row kept.
SELECT user_id, txn_count, total_amount, avg_amount, fraud_count FROM account_rollups
