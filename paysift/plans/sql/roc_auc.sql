-- Exact ROC AUC by the rank-sum formula; ties count one half.
WITH s AS (
  SELECT probability[2] AS score, isFraud AS y FROM scored_txns
), c AS (
  SELECT score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM s GROUP BY score
), r AS (
  SELECT score, pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c
)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN CAST(sum(CAST(pos AS HUGEINT) * (2 * below + neg)) AS DOUBLE) / (2.0 * sum(pos) * sum(neg)) END AS auc
FROM r
