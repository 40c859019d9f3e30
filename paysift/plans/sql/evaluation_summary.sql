-- One-row evaluation of the scored transactions.
WITH src AS (
  SELECT CAST(isFraud AS DOUBLE) AS y, CAST(prediction AS DOUBLE) AS p, CAST(probability[2] AS DOUBLE) AS score FROM scored_txns
), c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
         count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp,
         count(*) FILTER (WHERE y = 0) AS n0, count(*) FILTER (WHERE y = 1) AS n1,
         count(*) FILTER (WHERE y = p) AS hits
  FROM src
), m AS (
  SELECT *,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS prec0,
         CASE WHEN n0 > 0 THEN tn / n0 ELSE 0.0 END AS rec0,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS prec1,
         CASE WHEN n1 > 0 THEN tp / n1 ELSE 0.0 END AS rec1
  FROM c
), f AS (
  SELECT *,
         CASE WHEN prec0 + rec0 > 0 THEN 2 * prec0 * rec0 / (prec0 + rec0) ELSE 0.0 END AS f1_0,
         CASE WHEN prec1 + rec1 > 0 THEN 2 * prec1 * rec1 / (prec1 + rec1) ELSE 0.0 END AS f1_1
  FROM m
), sc AS (
  SELECT score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM src GROUP BY score
), r AS (
  SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM sc
), auc AS (
  SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN CAST(sum(CAST(pos AS HUGEINT) * (2 * below + neg)) AS DOUBLE) / (2.0 * sum(pos) * sum(neg)) END AS auc
  FROM r
)
SELECT CASE WHEN n > 0 THEN hits / n ELSE 0.0 END AS Accuracy,
       prec0 AS Prec_Normal, rec0 AS Rec_Normal, prec1 AS Prec_Fraud, rec1 AS Rec_Fraud,
       (rec0 + rec1) / 2 AS Macro_Recall,
       CASE WHEN n0 + n1 > 0 THEN (f1_0 * n0 + f1_1 * n1) / (n0 + n1) ELSE 0.0 END AS F1_Score,
       auc.auc AS AUC
FROM f CROSS JOIN auc
