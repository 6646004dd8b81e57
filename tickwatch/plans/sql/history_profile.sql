SELECT count(*) AS "rows", count(DISTINCT symbol) AS symbols
FROM daily_bars WHERE trade_date > DATE '2025-09-12' - 30
