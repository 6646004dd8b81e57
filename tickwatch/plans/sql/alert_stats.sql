SELECT alert_type, severity, count(*) AS count, coalesce(avg(threshold_value::DOUBLE), 0.0) AS avg_threshold,
       min(detected_at) AS first_detected, max(detected_at) AS last_detected
FROM alert_history GROUP BY alert_type, severity
ORDER BY count DESC, alert_type NULLS FIRST, severity NULLS FIRST
