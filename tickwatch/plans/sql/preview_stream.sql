SELECT symbol, price, volume, price_change_pct, "timestamp" FROM {{decoded_trades}}
