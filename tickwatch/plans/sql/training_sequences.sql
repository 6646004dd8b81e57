-- Feature sequences over the last 30 days of daily bars before 2025-09-12.
SELECT symbol, end_date, sequence FROM (
  SELECT symbol, trade_date AS end_date,
         list([close_price, total_volume, price_change_pct, volatility, ma5_price, ma5_volume,
               price_momentum, volume_ratio, volatility_change, price_range])
           OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS sequence
  FROM (
    SELECT * FROM {{recent_features}}
    WHERE COLUMNS(* EXCLUDE (symbol, trade_date)) IS NOT NULL
      AND NOT isnan(COLUMNS(* EXCLUDE (symbol, trade_date)))
  )
) WHERE len(sequence) = 10
