SELECT symbol, symbol_full, name, price, volume, price_change_pct, "timestamp", trade_id, anomaly_type
FROM {{decoded_trades}}
WHERE trade_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY record_ts DESC, "partition" DESC, "offset" DESC) = 1
