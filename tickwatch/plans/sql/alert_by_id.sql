WITH l AS (SELECT * FROM {{latest_alerts}})
SELECT * FROM l WHERE alert_id = (SELECT max(alert_id) FROM l)
