SELECT symbol, symbol_full, name, price, volume, price_change_pct, "timestamp", trade_id, anomaly_type
FROM {{decoded_trades}}
