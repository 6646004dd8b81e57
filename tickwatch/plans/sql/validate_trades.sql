SELECT * EXCLUDE (reasons), len(reasons) = 0 AS accepted, reasons FROM (
  SELECT *, list_filter([
    CASE WHEN trade_id IS NULL THEN 'trade_id_null' END,
    CASE WHEN length(symbol) > 10 THEN 'symbol_length' END,
    CASE WHEN length(symbol_full) > 20 THEN 'symbol_full_length' END,
    CASE WHEN length(name) > 100 THEN 'name_length' END,
    CASE WHEN NOT regexp_full_match(symbol, '[A-Z]{1,6}') THEN 'symbol_format' END,
    CASE WHEN isnan(price) OR NOT (price > 0) THEN 'price_invalid' END,
    CASE WHEN volume < 0 THEN 'volume_negative' END,
    CASE WHEN anomaly_type NOT IN ('pump', 'dump', 'wash') THEN 'anomaly_type_unknown' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM trade_ticks
)
