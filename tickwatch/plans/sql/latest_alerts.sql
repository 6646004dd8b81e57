-- Latest-alerts table: per (alert_id, alert_type), the last-arriving record.
SELECT alert_id, symbol, alert_type, severity, description, price, volume, threshold_value,
       detected_at, metadata
FROM {{decoded_alerts}}
WHERE alert_id IS NOT NULL AND alert_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY alert_id, alert_type
                           ORDER BY record_ts DESC, "partition" DESC, "offset" DESC) = 1
