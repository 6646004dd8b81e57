SELECT count(*) AS samples, count(*) FILTER (WHERE is_anomaly) AS anomalies,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE is_anomaly) * 100.0 / count(*) END AS anomaly_rate,
       min(error) AS min_score, max(error) AS max_score, avg(error) AS mean_score
FROM {{score_autoencoder}}
