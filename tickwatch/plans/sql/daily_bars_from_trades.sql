SELECT symbol, trade_date, open_price, close_price, high_price, low_price,
       total_volume, trade_count,
       CASE WHEN open_price = 0 OR open_price IS NULL THEN NULL
            ELSE (close_price - open_price) / open_price * 100 END AS price_change_pct,
       CASE WHEN price_stddev IS NULL THEN NULL
            WHEN avg_price > 0 THEN price_stddev / avg_price ELSE 0.0 END AS volatility
FROM (
  SELECT symbol, CAST(timezone('UTC', "timestamp") AS DATE) AS trade_date,
         arg_min_null(price, {'t': "timestamp", 'id': trade_id}) AS open_price,
         arg_max_null(price, {'t': "timestamp", 'id': trade_id}) AS close_price,
         max(price) AS high_price, min(price) AS low_price,
         CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS trade_count,
         avg(price) AS avg_price, stddev_samp(price) AS price_stddev
  FROM {{archive}}
  WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY ALL
)
