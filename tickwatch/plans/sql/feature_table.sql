SELECT * FROM {{daily_features}}
WHERE COLUMNS(* EXCLUDE (symbol, trade_date)) IS NOT NULL
  AND NOT isnan(COLUMNS(* EXCLUDE (symbol, trade_date)))
