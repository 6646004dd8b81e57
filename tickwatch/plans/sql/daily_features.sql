-- Daily measures as double plus the six derived features, over every row with a symbol.
SELECT symbol, trade_date, open_price, close_price, high_price, low_price, total_volume,
       trade_count, price_change_pct, volatility, ma5_price, ma5_volume,
       CASE WHEN prev_close = 0 THEN NULL ELSE close_price / prev_close - 1 END AS price_momentum,
       CASE WHEN ma5_volume = 0 THEN NULL ELSE total_volume / ma5_volume END AS volume_ratio,
       CASE WHEN prev_vol = 0 THEN NULL ELSE volatility / prev_vol - 1 END AS volatility_change,
       CASE WHEN close_price = 0 THEN NULL ELSE (high_price - low_price) / close_price END AS price_range
FROM (
  SELECT *,
    CASE WHEN count(close_price) OVER w5 = 5 THEN avg(close_price) OVER w5 END AS ma5_price,
    CASE WHEN count(total_volume) OVER w5 = 5 THEN avg(total_volume) OVER w5 END AS ma5_volume,
    last_value(close_price IGNORE NULLS) OVER before AS prev_close,
    last_value(volatility IGNORE NULLS) OVER before AS prev_vol
  FROM (
    SELECT symbol, trade_date,
           open_price::DOUBLE AS open_price, close_price::DOUBLE AS close_price,
           high_price::DOUBLE AS high_price, low_price::DOUBLE AS low_price,
           total_volume::DOUBLE AS total_volume, trade_count::DOUBLE AS trade_count,
           price_change_pct::DOUBLE AS price_change_pct, volatility::DOUBLE AS volatility
    FROM daily_bars WHERE symbol IS NOT NULL
  )
  WINDOW w5 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         before AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
