SELECT * FROM daily_bars WHERE symbol = (SELECT min(symbol) FROM daily_bars)
ORDER BY trade_date DESC LIMIT 30
