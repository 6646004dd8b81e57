SELECT * REPLACE (timezone('UTC', detected_at) AS detected_at, timezone('UTC', created_at) AS created_at)
FROM alert_history
UNION ALL
SELECT * FROM {{append_alert_history}}
