SELECT symbol, trade_date, price_momentum FROM {{daily_features}}
