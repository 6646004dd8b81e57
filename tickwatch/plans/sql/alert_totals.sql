SELECT count(*) AS total_alerts FROM alert_history
