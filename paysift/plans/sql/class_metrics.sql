-- Precision, recall and F1 per label; zero denominators give 0.
WITH c AS (
  SELECT count(*) FILTER (WHERE isFraud = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE isFraud = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE isFraud = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE isFraud = 1 AND prediction = 1) AS tp
  FROM scored_txns
), pr AS (
  SELECT 0 AS label, CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS precision,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS recall FROM c
  UNION ALL
  SELECT 1, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END FROM c
)
SELECT label, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM pr ORDER BY label
