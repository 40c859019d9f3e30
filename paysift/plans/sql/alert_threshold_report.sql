-- What alerting from each distinct score on would catch.
WITH per_score AS (
  SELECT probability[2] AS threshold, count(*) AS n, count(*) FILTER (WHERE isFraud = 1) AS frauds,
         coalesce(sum(CAST(amount AS DECIMAL(38, 2))) FILTER (WHERE isFraud = 1), 0) AS money
  FROM scored_txns GROUP BY 1
),
running AS (
  SELECT threshold, sum(n) OVER w AS alerts, sum(frauds) OVER w AS caught, sum(money) OVER w AS money,
         sum(frauds) OVER () AS every
  FROM per_score WINDOW w AS (ORDER BY threshold DESC)
)
SELECT threshold, CAST(alerts AS BIGINT) AS alerts, CAST(caught AS BIGINT) AS caught_fraud,
       CAST(money AS DOUBLE) AS caught_amount, caught / alerts AS precision,
       CASE WHEN every > 0 THEN caught / every ELSE 0.0 END AS recall
FROM running
