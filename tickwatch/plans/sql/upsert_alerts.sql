SELECT * FROM {{latest_alerts}}
