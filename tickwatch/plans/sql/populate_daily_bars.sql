SELECT coalesce(e.symbol, i.symbol) AS symbol, coalesce(e.trade_date, i.trade_date) AS trade_date,
       CASE WHEN e.trade_date IS NULL THEN i.open_price ELSE e.open_price END AS open_price,
       CASE WHEN i.trade_date IS NULL THEN e.close_price ELSE i.close_price END AS close_price,
       CASE WHEN e.trade_date IS NULL THEN i.high_price WHEN i.trade_date IS NULL THEN e.high_price
            ELSE greatest(e.high_price, i.high_price) END AS high_price,
       CASE WHEN e.trade_date IS NULL THEN i.low_price WHEN i.trade_date IS NULL THEN e.low_price
            ELSE least(e.low_price, i.low_price) END AS low_price,
       CASE WHEN e.trade_date IS NULL THEN i.total_volume WHEN i.trade_date IS NULL THEN e.total_volume
            ELSE e.total_volume + i.total_volume END AS total_volume,
       CASE WHEN e.trade_date IS NULL THEN i.trade_count WHEN i.trade_date IS NULL THEN e.trade_count
            ELSE e.trade_count + i.trade_count END AS trade_count,
       CASE WHEN i.trade_date IS NULL THEN e.price_change_pct ELSE i.price_change_pct END AS price_change_pct,
       CASE WHEN i.trade_date IS NULL THEN e.volatility ELSE i.volatility END AS volatility
FROM daily_bars e FULL JOIN {{stored_increments}} i ON e.symbol = i.symbol AND e.trade_date = i.trade_date
