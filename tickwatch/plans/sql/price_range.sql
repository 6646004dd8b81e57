SELECT symbol, trade_date, price_range FROM {{daily_features}}
