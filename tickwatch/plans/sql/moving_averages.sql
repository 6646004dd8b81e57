SELECT symbol, trade_date, ma5_price, ma5_volume FROM {{daily_features}}
