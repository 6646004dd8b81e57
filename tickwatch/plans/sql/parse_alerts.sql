SELECT alert_id, symbol, alert_type, severity, description, price, volume, threshold_value,
       detected_at, metadata
FROM {{decoded_alerts}}
