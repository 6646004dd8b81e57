-- Every trade record once, keyed by symbol, with the time columns.
SELECT symbol AS key, symbol, symbol_full, name, price, volume, price_change_pct, "timestamp", trade_id, anomaly_type,
       TIMESTAMP '2025-09-13 00:00:00' AS processing_time,
       CAST(hour("timestamp") AS INTEGER) AS hour, CAST(minute("timestamp") AS INTEGER) AS minute
FROM {{decoded_trades}}
