SELECT *, 'wash_trading' AS alert_type, 'high' AS severity,
       'High volume (' || format('{:,}', total_volume) || ') with minimal price change' AS description
FROM {{one_minute_bars}}
WHERE total_volume > 500000 AND abs(price_change_pct) < 1 AND volatility < 0.001
