SELECT symbol, trade_date, volume_ratio FROM {{daily_features}}
