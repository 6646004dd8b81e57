SELECT * EXCLUDE (reasons), len(reasons) = 0 AS accepted, reasons FROM (
  SELECT *, list_filter([
    CASE WHEN trade_date IS NULL THEN 'trade_date_null' END,
    CASE WHEN length(symbol) > 10 THEN 'symbol_length' END,
    CASE WHEN NOT regexp_full_match(symbol, '[A-Z]{1,6}') THEN 'symbol_format' END,
    CASE WHEN coalesce(NOT (open_price > 0), false) OR coalesce(NOT (close_price > 0), false)
           OR coalesce(NOT (high_price > 0), false) OR coalesce(NOT (low_price > 0), false)
         THEN 'price_invalid' END,
    CASE WHEN total_volume < 0 THEN 'volume_negative' END,
    CASE WHEN trade_count < 0 THEN 'count_negative' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM daily_bars
)
