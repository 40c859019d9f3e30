-- The feature table: risky rows, their columns and 22 features, numeric NULL/NaN filled with 0.
WITH r AS (
  SELECT * FROM txn_typed WHERE type IN ('CASH_OUT', 'TRANSFER')
), w AS (
  SELECT txn_id,
         lag(step) OVER wo AS o_prev, lag(txn_id) OVER wo AS o_id,
         lag(step) OVER wd AS d_prev, lag(txn_id) OVER wd AS d_id,
         count(*) OVER wdp AS d_cnt,
         coalesce(sum(CAST(amount AS DECIMAL(38,2))) OVER wdp, 0) AS d_amt,
         coalesce(sum(isFraud) OVER wdp, 0) AS d_fr
  FROM r
  WINDOW wo AS (PARTITION BY nameOrig ORDER BY step ASC NULLS FIRST, txn_id),
         wd AS (PARTITION BY nameDest ORDER BY step ASC NULLS FIRST, txn_id),
         wdp AS (PARTITION BY nameDest ORDER BY step ASC NULLS FIRST, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), b AS (
  SELECT txn_id,
         count(*) OVER w1 AS c1, coalesce(sum(CAST(amount AS DECIMAL(38,2))) OVER w1, 0) AS s1,
         count(*) OVER w24 AS c24, coalesce(sum(CAST(amount AS DECIMAL(38,2))) OVER w24, 0) AS s24
  FROM r WHERE step IS NOT NULL
  WINDOW w1 AS (PARTITION BY nameDest ORDER BY step RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING),
         w24 AS (PARTITION BY nameDest ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
), f AS (
  SELECT r.*,
         (oldbalanceOrg - amount) - newbalanceOrig AS errorBalanceOrig,
         (oldbalanceDest + amount) - newbalanceDest AS errorBalanceDest,
         CASE WHEN isnan((oldbalanceOrg - amount) - newbalanceOrig) OR (oldbalanceOrg - amount) - newbalanceOrig <> 0 THEN 1 ELSE 0 END AS is_errorBalanceOrig,
         CASE WHEN isnan((oldbalanceDest + amount) - newbalanceDest) OR (oldbalanceDest + amount) - newbalanceDest <> 0 THEN 1 ELSE 0 END AS is_errorBalanceDest,
         CASE WHEN type = 'TRANSFER' THEN 1 ELSE 0 END AS is_transfer,
         CASE WHEN type = 'CASH_OUT' THEN 1 ELSE 0 END AS is_cash_out,
         step % 24 AS hour_of_day,
         (step // 24) % 7 AS day_of_week,
         CASE WHEN w.o_id IS NULL THEN 0 ELSE coalesce(w.o_prev, 0) END AS orig_prev_step,
         CASE WHEN w.o_id IS NOT NULL AND w.o_prev IS NOT NULL AND step IS NOT NULL THEN step - w.o_prev ELSE -1 END AS orig_delta_step,
         CASE WHEN w.d_id IS NULL THEN 0 ELSE coalesce(w.d_prev, 0) END AS dest_prev_step,
         CASE WHEN w.d_id IS NOT NULL AND w.d_prev IS NOT NULL AND step IS NOT NULL THEN step - w.d_prev ELSE -1 END AS dest_delta_step,
         w.d_cnt AS dest_count_past,
         CAST(w.d_amt AS DOUBLE) AS dest_sum_amount_past,
         CAST(w.d_fr AS BIGINT) AS dest_hist_fraud,
         coalesce(b.c1, 0) AS dest_tx_count_1h,
         CAST(coalesce(b.s1, 0) AS DOUBLE) AS dest_amount_sum_1h,
         coalesce(b.c24, 0) AS dest_tx_count_24h,
         CAST(coalesce(b.s24, 0) AS DOUBLE) AS dest_amount_sum_24h,
         CASE WHEN amount = oldbalanceOrg THEN 1 ELSE 0 END AS is_all_orig_balance,
         CASE WHEN oldbalanceDest = 0 THEN 1 ELSE 0 END AS is_dest_zero_init,
         CASE WHEN oldbalanceOrg = 0 THEN 1 ELSE 0 END AS is_org_zero_init
  FROM r JOIN w USING (txn_id) LEFT JOIN b USING (txn_id)
), filled AS (
  SELECT
  txn_id,
  coalesce(step, 0) AS step,
  type,
  CASE WHEN amount IS NULL OR isnan(amount) THEN 0.0 ELSE amount END AS amount,
  nameOrig,
  CASE WHEN oldbalanceOrg IS NULL OR isnan(oldbalanceOrg) THEN 0.0 ELSE oldbalanceOrg END AS oldbalanceOrg,
  CASE WHEN newbalanceOrig IS NULL OR isnan(newbalanceOrig) THEN 0.0 ELSE newbalanceOrig END AS newbalanceOrig,
  nameDest,
  CASE WHEN oldbalanceDest IS NULL OR isnan(oldbalanceDest) THEN 0.0 ELSE oldbalanceDest END AS oldbalanceDest,
  CASE WHEN newbalanceDest IS NULL OR isnan(newbalanceDest) THEN 0.0 ELSE newbalanceDest END AS newbalanceDest,
  coalesce(isFraud, 0) AS isFraud,
  coalesce(isFlaggedFraud, 0) AS isFlaggedFraud,
  CASE WHEN errorBalanceOrig IS NULL OR isnan(errorBalanceOrig) THEN 0.0 ELSE errorBalanceOrig END AS errorBalanceOrig,
  CASE WHEN errorBalanceDest IS NULL OR isnan(errorBalanceDest) THEN 0.0 ELSE errorBalanceDest END AS errorBalanceDest,
  coalesce(is_errorBalanceOrig, 0) AS is_errorBalanceOrig,
  coalesce(is_errorBalanceDest, 0) AS is_errorBalanceDest,
  coalesce(is_transfer, 0) AS is_transfer,
  coalesce(is_cash_out, 0) AS is_cash_out,
  coalesce(hour_of_day, 0) AS hour_of_day,
  coalesce(day_of_week, 0) AS day_of_week,
  coalesce(orig_prev_step, 0) AS orig_prev_step,
  coalesce(orig_delta_step, 0) AS orig_delta_step,
  coalesce(dest_prev_step, 0) AS dest_prev_step,
  coalesce(dest_delta_step, 0) AS dest_delta_step,
  coalesce(dest_count_past, 0) AS dest_count_past,
  CASE WHEN dest_sum_amount_past IS NULL OR isnan(dest_sum_amount_past) THEN 0.0 ELSE dest_sum_amount_past END AS dest_sum_amount_past,
  coalesce(dest_hist_fraud, 0) AS dest_hist_fraud,
  coalesce(dest_tx_count_1h, 0) AS dest_tx_count_1h,
  CASE WHEN dest_amount_sum_1h IS NULL OR isnan(dest_amount_sum_1h) THEN 0.0 ELSE dest_amount_sum_1h END AS dest_amount_sum_1h,
  coalesce(dest_tx_count_24h, 0) AS dest_tx_count_24h,
  CASE WHEN dest_amount_sum_24h IS NULL OR isnan(dest_amount_sum_24h) THEN 0.0 ELSE dest_amount_sum_24h END AS dest_amount_sum_24h,
  coalesce(is_all_orig_balance, 0) AS is_all_orig_balance,
  coalesce(is_dest_zero_init, 0) AS is_dest_zero_init,
  coalesce(is_org_zero_init, 0) AS is_org_zero_init
  FROM f
)
SELECT * FROM filled
