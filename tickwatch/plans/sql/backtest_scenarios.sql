-- Labelled trades (seed 42, rate 5 %), their one-minute bars and the rules each bar raises;
-- rows are counted per (label, alert type), bars raising nothing under a NULL type.
WITH labelled AS (SELECT * FROM {{inject_scenarios}}),
bars AS (
SELECT symbol, window_start, window_start + INTERVAL 1 minute AS window_end,
       trade_count, total_volume, avg_price, min_price, max_price, price_stddev,
       open_price, close_price,
       CASE WHEN open_price = 0 OR open_price IS NULL THEN NULL
            ELSE (close_price - open_price) / open_price * 100 END AS price_change_pct,
       CASE WHEN avg_price > 0 THEN price_stddev / avg_price ELSE 0.0 END AS volatility
FROM (
  SELECT symbol,
         time_bucket(INTERVAL 1 minute, timezone('UTC', "timestamp")) AS window_start,
         count(*) AS trade_count,
         CAST(sum(volume) AS BIGINT) AS total_volume,
         avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
         stddev_samp(price) AS price_stddev,
         arg_min_null(price, {'t': "timestamp", 'k': trade_id IS NOT NULL, 'id': trade_id, 'a': ingested_at, 'pn': price IS NOT NULL, 'pr': price}) AS open_price,
         arg_max_null(price, {'t': "timestamp", 'k': trade_id IS NOT NULL, 'id': trade_id, 'a': ingested_at, 'pn': price IS NOT NULL, 'pr': price}) AS close_price
  FROM labelled
  WHERE "timestamp" IS NOT NULL
  GROUP BY ALL
)
),
alerts AS (
  SELECT symbol, window_start, 'pump_and_dump' AS alert_type FROM bars
  WHERE price_change_pct > 15 AND total_volume > 100000
  UNION ALL SELECT symbol, window_start, 'wash_trading' FROM bars
  WHERE total_volume > 500000 AND abs(price_change_pct) < 1 AND volatility < 0.001
  UNION ALL SELECT symbol, window_start, 'volume_spike' FROM bars WHERE total_volume > 1000000
  UNION ALL SELECT symbol, window_start, 'price_manipulation' FROM bars WHERE price_change_pct < -15
),
raised AS (
  SELECT * FROM alerts
  UNION ALL
  SELECT symbol, window_start, NULL FROM bars b
  WHERE NOT EXISTS (SELECT 1 FROM alerts a WHERE a.symbol IS NOT DISTINCT FROM b.symbol
                                             AND a.window_start = b.window_start)
),
labels AS (
  SELECT symbol, time_bucket(INTERVAL 1 minute, timezone('UTC', "timestamp")) AS window_start,
         anomaly_type, count(*) AS n
  FROM labelled WHERE "timestamp" IS NOT NULL GROUP BY ALL
),
counted AS (
  SELECT l.anomaly_type, r.alert_type, sum(l.n) AS trades, count(*) AS bars
  FROM labels l JOIN raised r ON l.symbol IS NOT DISTINCT FROM r.symbol AND l.window_start = r.window_start
  GROUP BY ALL
),
untimed AS (
  SELECT anomaly_type, NULL::VARCHAR AS alert_type, count(*) AS trades, 0 AS bars
  FROM labelled WHERE "timestamp" IS NULL GROUP BY ALL
)
SELECT anomaly_type, alert_type, CAST(sum(trades) AS BIGINT) AS trades, CAST(sum(bars) AS BIGINT) AS bars
FROM (SELECT * FROM counted UNION ALL SELECT * FROM untimed)
GROUP BY ALL
