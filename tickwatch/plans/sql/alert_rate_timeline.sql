-- Stored alerts per hour of detection.
SELECT date_trunc('hour', detected_at) AS period_start, count(*) AS alerts
FROM alert_history
GROUP BY 1
ORDER BY 1
