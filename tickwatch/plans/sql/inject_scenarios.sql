-- Seeded MD5 draw per trade_id (seed 42, rate 5%): kind 0 pump, 1 dump, 2 wash.
SELECT symbol, symbol_full, name,
       CASE WHEN NOT chosen THEN price WHEN k = 0 THEN price * 1.2 WHEN k = 1 THEN price * 0.8 ELSE price END AS price,
       CASE WHEN NOT chosen THEN volume WHEN k = 2 THEN volume * 30 ELSE volume * 15 END AS volume,
       price_change_pct, "timestamp", trade_id,
       CASE WHEN NOT chosen THEN anomaly_type WHEN k = 0 THEN 'pump' WHEN k = 1 THEN 'dump' ELSE 'wash' END AS anomaly_type,
       ingested_at
FROM (
  SELECT *, coalesce(trade_id IS NOT NULL AND u < 0.05, false) AS chosen FROM (
    SELECT *, ('0x' || substr(h, 1, 8))::UBIGINT / 4294967296.0 AS u,
              ('0x' || substr(h, 9, 8))::UBIGINT % 3 AS k
    FROM (SELECT *, md5('42:' || trade_id) AS h FROM trade_ticks)
  )
)
