SELECT alert_id, symbol, alert_type, severity, coalesce(description, '') AS description,
       TRY_CAST(price::VARCHAR AS DECIMAL(10,2)) AS price, volume,
       TRY_CAST(threshold_value::VARCHAR AS DECIMAL(10,2)) AS threshold_value, detected_at,
       false AS investigated, NULL::VARCHAR AS investigation_notes,
       TIMESTAMP '2025-09-13 00:00:00' AS created_at
FROM {{decoded_alerts}} d
WHERE alert_id IS NOT NULL AND alert_type IS NOT NULL AND severity IS NOT NULL AND detected_at IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM alert_history h WHERE h.alert_id = d.alert_id)
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY record_ts, "partition", "offset") = 1
