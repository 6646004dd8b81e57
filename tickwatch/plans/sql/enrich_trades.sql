WITH j AS (
  SELECT t.*, i.name AS i_name, i.base_price::DOUBLE AS base, i.symbol_full IS NOT NULL AS matched,
         CASE WHEN t.symbol_full IS NULL THEN t.symbol
              WHEN ends_with(t.symbol_full, '.XQ') THEN left(t.symbol_full, length(t.symbol_full) - 3)
              ELSE t.symbol_full END AS new_symbol
  FROM trade_ticks t LEFT JOIN instruments i ON t.symbol_full = i.symbol_full
)
SELECT new_symbol AS symbol, symbol_full,
       CASE WHEN matched THEN i_name ELSE name END AS name, price, volume,
       CASE WHEN matched AND base > 0 THEN
         CASE WHEN isfinite((price - base) / base * 100)
              THEN round(((price - base) / base * 100)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE
              ELSE (price - base) / base * 100 END
       END AS price_change_pct,
       "timestamp",
       coalesce(trade_id, new_symbol || '_' || epoch_us("timestamp")::VARCHAR) AS trade_id,
       anomaly_type, ingested_at
FROM j
