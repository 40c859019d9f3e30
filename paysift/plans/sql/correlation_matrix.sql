-- Pearson correlation of every ordered pair of the seven numeric columns, after dropping NULL/NaN rows.
WITH clean AS (
  SELECT CAST(step AS DOUBLE) AS step, CAST(amount AS DOUBLE) AS amount, CAST(oldbalanceOrg AS DOUBLE) AS oldbalanceOrg, CAST(newbalanceOrig AS DOUBLE) AS newbalanceOrig, CAST(oldbalanceDest AS DOUBLE) AS oldbalanceDest, CAST(newbalanceDest AS DOUBLE) AS newbalanceDest, CAST(isFraud AS DOUBLE) AS isFraud
  FROM txn_typed WHERE step IS NOT NULL AND NOT isnan(CAST(step AS DOUBLE)) AND amount IS NOT NULL AND NOT isnan(CAST(amount AS DOUBLE)) AND oldbalanceOrg IS NOT NULL AND NOT isnan(CAST(oldbalanceOrg AS DOUBLE)) AND newbalanceOrig IS NOT NULL AND NOT isnan(CAST(newbalanceOrig AS DOUBLE)) AND oldbalanceDest IS NOT NULL AND NOT isnan(CAST(oldbalanceDest AS DOUBLE)) AND newbalanceDest IS NOT NULL AND NOT isnan(CAST(newbalanceDest AS DOUBLE)) AND isFraud IS NOT NULL AND NOT isnan(CAST(isFraud AS DOUBLE))
)
SELECT feature_1, feature_2, correlation FROM (
SELECT 'step' AS feature_1, 'step' AS feature_2, CAST(1.0 AS DOUBLE) AS correlation, 0 AS pos
UNION ALL
SELECT 'step' AS feature_1, 'amount' AS feature_2, CAST(CASE WHEN var_samp(step) * var_samp(amount) > 0 THEN covar_samp(step, amount) / sqrt(var_samp(step) * var_samp(amount)) END AS DOUBLE) AS correlation, 1 AS pos FROM clean
UNION ALL
SELECT 'step' AS feature_1, 'oldbalanceOrg' AS feature_2, CAST(CASE WHEN var_samp(step) * var_samp(oldbalanceOrg) > 0 THEN covar_samp(step, oldbalanceOrg) / sqrt(var_samp(step) * var_samp(oldbalanceOrg)) END AS DOUBLE) AS correlation, 2 AS pos FROM clean
UNION ALL
SELECT 'step' AS feature_1, 'newbalanceOrig' AS feature_2, CAST(CASE WHEN var_samp(step) * var_samp(newbalanceOrig) > 0 THEN covar_samp(step, newbalanceOrig) / sqrt(var_samp(step) * var_samp(newbalanceOrig)) END AS DOUBLE) AS correlation, 3 AS pos FROM clean
UNION ALL
SELECT 'step' AS feature_1, 'oldbalanceDest' AS feature_2, CAST(CASE WHEN var_samp(step) * var_samp(oldbalanceDest) > 0 THEN covar_samp(step, oldbalanceDest) / sqrt(var_samp(step) * var_samp(oldbalanceDest)) END AS DOUBLE) AS correlation, 4 AS pos FROM clean
UNION ALL
SELECT 'step' AS feature_1, 'newbalanceDest' AS feature_2, CAST(CASE WHEN var_samp(step) * var_samp(newbalanceDest) > 0 THEN covar_samp(step, newbalanceDest) / sqrt(var_samp(step) * var_samp(newbalanceDest)) END AS DOUBLE) AS correlation, 5 AS pos FROM clean
UNION ALL
SELECT 'step' AS feature_1, 'isFraud' AS feature_2, CAST(CASE WHEN var_samp(step) * var_samp(isFraud) > 0 THEN covar_samp(step, isFraud) / sqrt(var_samp(step) * var_samp(isFraud)) END AS DOUBLE) AS correlation, 6 AS pos FROM clean
UNION ALL
SELECT 'amount' AS feature_1, 'step' AS feature_2, CAST(CASE WHEN var_samp(amount) * var_samp(step) > 0 THEN covar_samp(amount, step) / sqrt(var_samp(amount) * var_samp(step)) END AS DOUBLE) AS correlation, 7 AS pos FROM clean
UNION ALL
SELECT 'amount' AS feature_1, 'amount' AS feature_2, CAST(1.0 AS DOUBLE) AS correlation, 8 AS pos
UNION ALL
SELECT 'amount' AS feature_1, 'oldbalanceOrg' AS feature_2, CAST(CASE WHEN var_samp(amount) * var_samp(oldbalanceOrg) > 0 THEN covar_samp(amount, oldbalanceOrg) / sqrt(var_samp(amount) * var_samp(oldbalanceOrg)) END AS DOUBLE) AS correlation, 9 AS pos FROM clean
UNION ALL
SELECT 'amount' AS feature_1, 'newbalanceOrig' AS feature_2, CAST(CASE WHEN var_samp(amount) * var_samp(newbalanceOrig) > 0 THEN covar_samp(amount, newbalanceOrig) / sqrt(var_samp(amount) * var_samp(newbalanceOrig)) END AS DOUBLE) AS correlation, 10 AS pos FROM clean
UNION ALL
SELECT 'amount' AS feature_1, 'oldbalanceDest' AS feature_2, CAST(CASE WHEN var_samp(amount) * var_samp(oldbalanceDest) > 0 THEN covar_samp(amount, oldbalanceDest) / sqrt(var_samp(amount) * var_samp(oldbalanceDest)) END AS DOUBLE) AS correlation, 11 AS pos FROM clean
UNION ALL
SELECT 'amount' AS feature_1, 'newbalanceDest' AS feature_2, CAST(CASE WHEN var_samp(amount) * var_samp(newbalanceDest) > 0 THEN covar_samp(amount, newbalanceDest) / sqrt(var_samp(amount) * var_samp(newbalanceDest)) END AS DOUBLE) AS correlation, 12 AS pos FROM clean
UNION ALL
SELECT 'amount' AS feature_1, 'isFraud' AS feature_2, CAST(CASE WHEN var_samp(amount) * var_samp(isFraud) > 0 THEN covar_samp(amount, isFraud) / sqrt(var_samp(amount) * var_samp(isFraud)) END AS DOUBLE) AS correlation, 13 AS pos FROM clean
UNION ALL
SELECT 'oldbalanceOrg' AS feature_1, 'step' AS feature_2, CAST(CASE WHEN var_samp(oldbalanceOrg) * var_samp(step) > 0 THEN covar_samp(oldbalanceOrg, step) / sqrt(var_samp(oldbalanceOrg) * var_samp(step)) END AS DOUBLE) AS correlation, 14 AS pos FROM clean
UNION ALL
SELECT 'oldbalanceOrg' AS feature_1, 'amount' AS feature_2, CAST(CASE WHEN var_samp(oldbalanceOrg) * var_samp(amount) > 0 THEN covar_samp(oldbalanceOrg, amount) / sqrt(var_samp(oldbalanceOrg) * var_samp(amount)) END AS DOUBLE) AS correlation, 15 AS pos FROM clean
UNION ALL
SELECT 'oldbalanceOrg' AS feature_1, 'oldbalanceOrg' AS feature_2, CAST(1.0 AS DOUBLE) AS correlation, 16 AS pos
UNION ALL
SELECT 'oldbalanceOrg' AS feature_1, 'newbalanceOrig' AS feature_2, CAST(CASE WHEN var_samp(oldbalanceOrg) * var_samp(newbalanceOrig) > 0 THEN covar_samp(oldbalanceOrg, newbalanceOrig) / sqrt(var_samp(oldbalanceOrg) * var_samp(newbalanceOrig)) END AS DOUBLE) AS correlation, 17 AS pos FROM clean
UNION ALL
SELECT 'oldbalanceOrg' AS feature_1, 'oldbalanceDest' AS feature_2, CAST(CASE WHEN var_samp(oldbalanceOrg) * var_samp(oldbalanceDest) > 0 THEN covar_samp(oldbalanceOrg, oldbalanceDest) / sqrt(var_samp(oldbalanceOrg) * var_samp(oldbalanceDest)) END AS DOUBLE) AS correlation, 18 AS pos FROM clean
UNION ALL
SELECT 'oldbalanceOrg' AS feature_1, 'newbalanceDest' AS feature_2, CAST(CASE WHEN var_samp(oldbalanceOrg) * var_samp(newbalanceDest) > 0 THEN covar_samp(oldbalanceOrg, newbalanceDest) / sqrt(var_samp(oldbalanceOrg) * var_samp(newbalanceDest)) END AS DOUBLE) AS correlation, 19 AS pos FROM clean
UNION ALL
SELECT 'oldbalanceOrg' AS feature_1, 'isFraud' AS feature_2, CAST(CASE WHEN var_samp(oldbalanceOrg) * var_samp(isFraud) > 0 THEN covar_samp(oldbalanceOrg, isFraud) / sqrt(var_samp(oldbalanceOrg) * var_samp(isFraud)) END AS DOUBLE) AS correlation, 20 AS pos FROM clean
UNION ALL
SELECT 'newbalanceOrig' AS feature_1, 'step' AS feature_2, CAST(CASE WHEN var_samp(newbalanceOrig) * var_samp(step) > 0 THEN covar_samp(newbalanceOrig, step) / sqrt(var_samp(newbalanceOrig) * var_samp(step)) END AS DOUBLE) AS correlation, 21 AS pos FROM clean
UNION ALL
SELECT 'newbalanceOrig' AS feature_1, 'amount' AS feature_2, CAST(CASE WHEN var_samp(newbalanceOrig) * var_samp(amount) > 0 THEN covar_samp(newbalanceOrig, amount) / sqrt(var_samp(newbalanceOrig) * var_samp(amount)) END AS DOUBLE) AS correlation, 22 AS pos FROM clean
UNION ALL
SELECT 'newbalanceOrig' AS feature_1, 'oldbalanceOrg' AS feature_2, CAST(CASE WHEN var_samp(newbalanceOrig) * var_samp(oldbalanceOrg) > 0 THEN covar_samp(newbalanceOrig, oldbalanceOrg) / sqrt(var_samp(newbalanceOrig) * var_samp(oldbalanceOrg)) END AS DOUBLE) AS correlation, 23 AS pos FROM clean
UNION ALL
SELECT 'newbalanceOrig' AS feature_1, 'newbalanceOrig' AS feature_2, CAST(1.0 AS DOUBLE) AS correlation, 24 AS pos
UNION ALL
SELECT 'newbalanceOrig' AS feature_1, 'oldbalanceDest' AS feature_2, CAST(CASE WHEN var_samp(newbalanceOrig) * var_samp(oldbalanceDest) > 0 THEN covar_samp(newbalanceOrig, oldbalanceDest) / sqrt(var_samp(newbalanceOrig) * var_samp(oldbalanceDest)) END AS DOUBLE) AS correlation, 25 AS pos FROM clean
UNION ALL
SELECT 'newbalanceOrig' AS feature_1, 'newbalanceDest' AS feature_2, CAST(CASE WHEN var_samp(newbalanceOrig) * var_samp(newbalanceDest) > 0 THEN covar_samp(newbalanceOrig, newbalanceDest) / sqrt(var_samp(newbalanceOrig) * var_samp(newbalanceDest)) END AS DOUBLE) AS correlation, 26 AS pos FROM clean
UNION ALL
SELECT 'newbalanceOrig' AS feature_1, 'isFraud' AS feature_2, CAST(CASE WHEN var_samp(newbalanceOrig) * var_samp(isFraud) > 0 THEN covar_samp(newbalanceOrig, isFraud) / sqrt(var_samp(newbalanceOrig) * var_samp(isFraud)) END AS DOUBLE) AS correlation, 27 AS pos FROM clean
UNION ALL
SELECT 'oldbalanceDest' AS feature_1, 'step' AS feature_2, CAST(CASE WHEN var_samp(oldbalanceDest) * var_samp(step) > 0 THEN covar_samp(oldbalanceDest, step) / sqrt(var_samp(oldbalanceDest) * var_samp(step)) END AS DOUBLE) AS correlation, 28 AS pos FROM clean
UNION ALL
SELECT 'oldbalanceDest' AS feature_1, 'amount' AS feature_2, CAST(CASE WHEN var_samp(oldbalanceDest) * var_samp(amount) > 0 THEN covar_samp(oldbalanceDest, amount) / sqrt(var_samp(oldbalanceDest) * var_samp(amount)) END AS DOUBLE) AS correlation, 29 AS pos FROM clean
UNION ALL
SELECT 'oldbalanceDest' AS feature_1, 'oldbalanceOrg' AS feature_2, CAST(CASE WHEN var_samp(oldbalanceDest) * var_samp(oldbalanceOrg) > 0 THEN covar_samp(oldbalanceDest, oldbalanceOrg) / sqrt(var_samp(oldbalanceDest) * var_samp(oldbalanceOrg)) END AS DOUBLE) AS correlation, 30 AS pos FROM clean
UNION ALL
SELECT 'oldbalanceDest' AS feature_1, 'newbalanceOrig' AS feature_2, CAST(CASE WHEN var_samp(oldbalanceDest) * var_samp(newbalanceOrig) > 0 THEN covar_samp(oldbalanceDest, newbalanceOrig) / sqrt(var_samp(oldbalanceDest) * var_samp(newbalanceOrig)) END AS DOUBLE) AS correlation, 31 AS pos FROM clean
UNION ALL
SELECT 'oldbalanceDest' AS feature_1, 'oldbalanceDest' AS feature_2, CAST(1.0 AS DOUBLE) AS correlation, 32 AS pos
UNION ALL
SELECT 'oldbalanceDest' AS feature_1, 'newbalanceDest' AS feature_2, CAST(CASE WHEN var_samp(oldbalanceDest) * var_samp(newbalanceDest) > 0 THEN covar_samp(oldbalanceDest, newbalanceDest) / sqrt(var_samp(oldbalanceDest) * var_samp(newbalanceDest)) END AS DOUBLE) AS correlation, 33 AS pos FROM clean
UNION ALL
SELECT 'oldbalanceDest' AS feature_1, 'isFraud' AS feature_2, CAST(CASE WHEN var_samp(oldbalanceDest) * var_samp(isFraud) > 0 THEN covar_samp(oldbalanceDest, isFraud) / sqrt(var_samp(oldbalanceDest) * var_samp(isFraud)) END AS DOUBLE) AS correlation, 34 AS pos FROM clean
UNION ALL
SELECT 'newbalanceDest' AS feature_1, 'step' AS feature_2, CAST(CASE WHEN var_samp(newbalanceDest) * var_samp(step) > 0 THEN covar_samp(newbalanceDest, step) / sqrt(var_samp(newbalanceDest) * var_samp(step)) END AS DOUBLE) AS correlation, 35 AS pos FROM clean
UNION ALL
SELECT 'newbalanceDest' AS feature_1, 'amount' AS feature_2, CAST(CASE WHEN var_samp(newbalanceDest) * var_samp(amount) > 0 THEN covar_samp(newbalanceDest, amount) / sqrt(var_samp(newbalanceDest) * var_samp(amount)) END AS DOUBLE) AS correlation, 36 AS pos FROM clean
UNION ALL
SELECT 'newbalanceDest' AS feature_1, 'oldbalanceOrg' AS feature_2, CAST(CASE WHEN var_samp(newbalanceDest) * var_samp(oldbalanceOrg) > 0 THEN covar_samp(newbalanceDest, oldbalanceOrg) / sqrt(var_samp(newbalanceDest) * var_samp(oldbalanceOrg)) END AS DOUBLE) AS correlation, 37 AS pos FROM clean
UNION ALL
SELECT 'newbalanceDest' AS feature_1, 'newbalanceOrig' AS feature_2, CAST(CASE WHEN var_samp(newbalanceDest) * var_samp(newbalanceOrig) > 0 THEN covar_samp(newbalanceDest, newbalanceOrig) / sqrt(var_samp(newbalanceDest) * var_samp(newbalanceOrig)) END AS DOUBLE) AS correlation, 38 AS pos FROM clean
UNION ALL
SELECT 'newbalanceDest' AS feature_1, 'oldbalanceDest' AS feature_2, CAST(CASE WHEN var_samp(newbalanceDest) * var_samp(oldbalanceDest) > 0 THEN covar_samp(newbalanceDest, oldbalanceDest) / sqrt(var_samp(newbalanceDest) * var_samp(oldbalanceDest)) END AS DOUBLE) AS correlation, 39 AS pos FROM clean
UNION ALL
SELECT 'newbalanceDest' AS feature_1, 'newbalanceDest' AS feature_2, CAST(1.0 AS DOUBLE) AS correlation, 40 AS pos
UNION ALL
SELECT 'newbalanceDest' AS feature_1, 'isFraud' AS feature_2, CAST(CASE WHEN var_samp(newbalanceDest) * var_samp(isFraud) > 0 THEN covar_samp(newbalanceDest, isFraud) / sqrt(var_samp(newbalanceDest) * var_samp(isFraud)) END AS DOUBLE) AS correlation, 41 AS pos FROM clean
UNION ALL
SELECT 'isFraud' AS feature_1, 'step' AS feature_2, CAST(CASE WHEN var_samp(isFraud) * var_samp(step) > 0 THEN covar_samp(isFraud, step) / sqrt(var_samp(isFraud) * var_samp(step)) END AS DOUBLE) AS correlation, 42 AS pos FROM clean
UNION ALL
SELECT 'isFraud' AS feature_1, 'amount' AS feature_2, CAST(CASE WHEN var_samp(isFraud) * var_samp(amount) > 0 THEN covar_samp(isFraud, amount) / sqrt(var_samp(isFraud) * var_samp(amount)) END AS DOUBLE) AS correlation, 43 AS pos FROM clean
UNION ALL
SELECT 'isFraud' AS feature_1, 'oldbalanceOrg' AS feature_2, CAST(CASE WHEN var_samp(isFraud) * var_samp(oldbalanceOrg) > 0 THEN covar_samp(isFraud, oldbalanceOrg) / sqrt(var_samp(isFraud) * var_samp(oldbalanceOrg)) END AS DOUBLE) AS correlation, 44 AS pos FROM clean
UNION ALL
SELECT 'isFraud' AS feature_1, 'newbalanceOrig' AS feature_2, CAST(CASE WHEN var_samp(isFraud) * var_samp(newbalanceOrig) > 0 THEN covar_samp(isFraud, newbalanceOrig) / sqrt(var_samp(isFraud) * var_samp(newbalanceOrig)) END AS DOUBLE) AS correlation, 45 AS pos FROM clean
UNION ALL
SELECT 'isFraud' AS feature_1, 'oldbalanceDest' AS feature_2, CAST(CASE WHEN var_samp(isFraud) * var_samp(oldbalanceDest) > 0 THEN covar_samp(isFraud, oldbalanceDest) / sqrt(var_samp(isFraud) * var_samp(oldbalanceDest)) END AS DOUBLE) AS correlation, 46 AS pos FROM clean
UNION ALL
SELECT 'isFraud' AS feature_1, 'newbalanceDest' AS feature_2, CAST(CASE WHEN var_samp(isFraud) * var_samp(newbalanceDest) > 0 THEN covar_samp(isFraud, newbalanceDest) / sqrt(var_samp(isFraud) * var_samp(newbalanceDest)) END AS DOUBLE) AS correlation, 47 AS pos FROM clean
UNION ALL
SELECT 'isFraud' AS feature_1, 'isFraud' AS feature_2, CAST(1.0 AS DOUBLE) AS correlation, 48 AS pos
) ORDER BY pos
