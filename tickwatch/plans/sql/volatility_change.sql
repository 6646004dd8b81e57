SELECT symbol, trade_date, volatility_change FROM {{daily_features}}
