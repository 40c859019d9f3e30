-- Scored rows per (true label, predicted class).
SELECT isFraud, prediction, count(*) AS count
FROM scored_txns GROUP BY isFraud, prediction ORDER BY isFraud, prediction
