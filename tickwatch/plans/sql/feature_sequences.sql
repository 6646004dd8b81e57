-- Runs of ten consecutive feature rows per symbol, ten features per step, oldest first.
SELECT symbol, end_date, sequence FROM (
  SELECT symbol, trade_date AS end_date,
         list([close_price, total_volume, price_change_pct, volatility, ma5_price, ma5_volume,
               price_momentum, volume_ratio, volatility_change, price_range])
           OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS sequence
  FROM {{feature_table}}
) WHERE len(sequence) = 10
