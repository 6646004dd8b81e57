SELECT e.symbol, e.trade_date, e.open_price, i.close_price,
       greatest(e.high_price, i.high_price) AS high_price,
       least(e.low_price, i.low_price) AS low_price,
       e.total_volume + i.total_volume AS total_volume,
       e.trade_count + i.trade_count AS trade_count,
       i.price_change_pct, i.volatility
FROM daily_bars e JOIN {{stored_increments}} i ON e.symbol = i.symbol AND e.trade_date = i.trade_date
