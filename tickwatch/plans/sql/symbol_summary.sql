SELECT symbol, count(*) AS trade_count, count(trade_id) AS trade_ids, avg(price) AS avg_price,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM {{archive}} WHERE symbol IS NOT NULL
GROUP BY symbol ORDER BY trade_count DESC, symbol LIMIT 20
