SELECT source, symbol, "rows",
       symbol IS NULL OR symbol IN (SELECT symbol FROM instruments) AS known
FROM (
  SELECT 'daily_bars' AS source, symbol, count(*) AS "rows" FROM daily_bars GROUP BY symbol
  UNION ALL
  SELECT 'alert_history', symbol, count(*) FROM alert_history GROUP BY symbol
)
