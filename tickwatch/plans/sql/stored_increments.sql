-- Daily bars of the trade archive at the stored decimal scales, rounded half up.
SELECT symbol, trade_date,
       TRY_CAST(open_price::VARCHAR AS DECIMAL(10,2)) AS open_price,
       TRY_CAST(close_price::VARCHAR AS DECIMAL(10,2)) AS close_price,
       TRY_CAST(high_price::VARCHAR AS DECIMAL(10,2)) AS high_price,
       TRY_CAST(low_price::VARCHAR AS DECIMAL(10,2)) AS low_price,
       total_volume, trade_count,
       TRY_CAST(price_change_pct::VARCHAR AS DECIMAL(6,2)) AS price_change_pct,
       TRY_CAST(volatility::VARCHAR AS DECIMAL(6,4)) AS volatility
FROM {{daily_bars_from_trades}}
