SELECT * EXCLUDE (reasons), len(reasons) = 0 AS accepted, reasons FROM (
  SELECT *, list_filter([
    CASE WHEN alert_id IS NULL THEN 'alert_id_null' END,
    CASE WHEN length(alert_id) > 50 THEN 'alert_id_length' END,
    CASE WHEN length(symbol) > 10 THEN 'symbol_length' END,
    CASE WHEN length(alert_type) > 20 THEN 'alert_type_length' END,
    CASE WHEN length(severity) > 10 THEN 'severity_length' END,
    CASE WHEN detected_at IS NULL THEN 'detected_at_null' END,
    CASE WHEN NOT regexp_full_match(symbol, '[A-Z]{1,6}') THEN 'symbol_format' END,
    CASE WHEN alert_type NOT IN ('pump_and_dump', 'wash_trading', 'volume_spike', 'price_manipulation')
         THEN 'alert_type_unknown' END,
    CASE WHEN severity NOT IN ('low', 'medium', 'high') THEN 'severity_unknown' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM alert_history
)
