SELECT * FROM alert_history ORDER BY detected_at DESC NULLS LAST, alert_id LIMIT 50
