SELECT * EXCLUDE (reasons), len(reasons) = 0 AS accepted, reasons FROM (
  SELECT *, list_filter([
    CASE WHEN symbol IS NULL THEN 'symbol_null' END,
    CASE WHEN length(symbol) > 10 THEN 'symbol_length' END,
    CASE WHEN symbol IS NOT NULL AND count(*) OVER (PARTITION BY symbol) > 1 THEN 'symbol_duplicate' END,
    CASE WHEN symbol_full IS NULL THEN 'symbol_full_null' END,
    CASE WHEN length(symbol_full) > 20 THEN 'symbol_full_length' END,
    CASE WHEN symbol_full IS NOT NULL AND count(*) OVER (PARTITION BY symbol_full) > 1 THEN 'symbol_full_duplicate' END,
    CASE WHEN name IS NULL THEN 'name_null' END,
    CASE WHEN length(name) > 100 THEN 'name_length' END,
    CASE WHEN length(sector) > 50 THEN 'sector_length' END,
    CASE WHEN NOT regexp_full_match(symbol, '[A-Z]{1,6}') THEN 'symbol_format' END,
    CASE WHEN NOT (base_price > 0) THEN 'base_price_invalid' END,
    CASE WHEN volatility < 0 THEN 'volatility_negative' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM instruments
)
