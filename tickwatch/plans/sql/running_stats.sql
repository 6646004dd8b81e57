SELECT *,
       CAST(sum(volume) OVER w AS BIGINT) AS cumulative_volume,
       avg(price) OVER w AS running_avg_price,
       row_number() OVER w AS trade_sequence
FROM trade_ticks
WHERE "timestamp" IS NOT NULL
WINDOW w AS (PARTITION BY symbol ORDER BY "timestamp", trade_id NULLS FIRST, ingested_at,
               symbol_full NULLS FIRST, name NULLS FIRST, price NULLS FIRST, volume NULLS FIRST,
               price_change_pct NULLS FIRST, anomaly_type NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
