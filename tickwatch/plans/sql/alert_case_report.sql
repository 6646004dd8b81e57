-- Cases per symbol and UTC day of detection, with the instrument and the day's figures where stored.
WITH cases AS (
  SELECT symbol, CAST(timezone('UTC', detected_at) AS DATE) AS trade_date, count(*) AS alerts,
         count(*) FILTER (investigated IS NOT TRUE) AS open_alerts,
         list_sort(list_distinct(list(alert_type))) AS alert_types
  FROM alert_history GROUP BY ALL
), listed AS (
  SELECT symbol, name, sector FROM instruments
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY name NULLS FIRST, sector NULLS FIRST) = 1
), days AS (
  SELECT symbol, trade_date, close_price, price_change_pct, total_volume FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date
    ORDER BY close_price NULLS FIRST, price_change_pct NULLS FIRST, total_volume NULLS FIRST) = 1
), ratios AS (
  SELECT symbol, trade_date, min(volume_ratio) AS volume_ratio FROM {{volume_ratio}} GROUP BY ALL
)
SELECT symbol, trade_date, name, sector, close_price, price_change_pct, total_volume, volume_ratio, alerts, open_alerts, alert_types
FROM cases LEFT JOIN listed USING (symbol) LEFT JOIN days USING (symbol, trade_date) LEFT JOIN ratios USING (symbol, trade_date)
