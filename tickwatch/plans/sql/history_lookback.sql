SELECT symbol, trade_date, open_price, high_price, low_price, close_price, total_volume,
       trade_count, price_change_pct, volatility
FROM daily_bars WHERE trade_date > DATE '2025-09-12' - 30
ORDER BY symbol, trade_date
