SELECT * FROM {{bar_alerts}}
