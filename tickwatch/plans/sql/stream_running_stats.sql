SELECT symbol, symbol_full, name, price, volume, price_change_pct, "timestamp", trade_id, anomaly_type,
       CAST(sum(volume) OVER w AS BIGINT) AS cumulative_volume,
       avg(price) OVER w AS running_avg_price,
       row_number() OVER w AS trade_sequence
FROM {{decoded_trades}}
WHERE "timestamp" IS NOT NULL
WINDOW w AS (PARTITION BY symbol ORDER BY "timestamp", trade_id NULLS FIRST, record_ts, "partition", "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
