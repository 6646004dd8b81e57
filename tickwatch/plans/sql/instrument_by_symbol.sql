SELECT symbol, symbol_full, name, sector, coalesce(volatility::DOUBLE, 0.0) AS volatility
FROM instruments WHERE symbol = upper((SELECT lower(min(symbol)) FROM instruments))
