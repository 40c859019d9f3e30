-- Gold rows: rule flag (both thresholds strict) and fraud label, NULL inputs giving 0.
SELECT user_id, txn_count, avg_amount, fraud_count,
       CASE WHEN txn_count > 20 AND avg_amount > 500 THEN 1 ELSE 0 END AS rule_risk_flag,
       CASE WHEN fraud_count > 0 THEN 1 ELSE 0 END AS label
FROM account_rollups
