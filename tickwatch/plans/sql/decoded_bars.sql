-- One-minute bars over the decoded trade topic; arrival is (append time, partition, offset).
SELECT symbol, window_start, window_start + INTERVAL 1 minute AS window_end,
       trade_count, total_volume, avg_price, min_price, max_price, price_stddev,
       open_price, close_price,
       CASE WHEN open_price = 0 OR open_price IS NULL THEN NULL
            ELSE (close_price - open_price) / open_price * 100 END AS price_change_pct,
       CASE WHEN avg_price > 0 THEN price_stddev / avg_price ELSE 0.0 END AS volatility
FROM (
  SELECT symbol, time_bucket(INTERVAL 1 minute, "timestamp") AS window_start,
         count(*) AS trade_count, CAST(sum(volume) AS BIGINT) AS total_volume,
         avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
         stddev_samp(price) AS price_stddev,
         arg_min_null(price, {'t': "timestamp", 'k': trade_id IS NOT NULL, 'id': trade_id,
                              'a': record_ts, 'p': "partition", 'o': "offset"}) AS open_price,
         arg_max_null(price, {'t': "timestamp", 'k': trade_id IS NOT NULL, 'id': trade_id,
                              'a': record_ts, 'p': "partition", 'o': "offset"}) AS close_price
  FROM {{decoded_trades}}
  WHERE "timestamp" IS NOT NULL
  GROUP BY ALL
)
