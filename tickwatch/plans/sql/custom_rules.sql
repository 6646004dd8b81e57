-- The retuned registry: volume spike above 2,000,000 and price manipulation below -10 %.
SELECT *, 'ALERT_' || symbol || '_' || strftime(window_start, '%Y%m%d_%H%M%S') AS alert_id,
       TIMESTAMP '2025-09-13 00:00:00' AS detected_at
FROM (
  SELECT * FROM {{pump_and_dump}}
  UNION ALL SELECT * FROM {{wash_trading}}
  UNION ALL
  SELECT *, 'volume_spike' AS alert_type, 'medium' AS severity,
         'Volume spike detected: ' || format('{:,}', total_volume) || ' trades' AS description
  FROM {{one_minute_bars}} WHERE total_volume > 2000000
  UNION ALL
  SELECT *, 'price_manipulation' AS alert_type, 'high' AS severity,
         'Sharp price decline: ' || CASE WHEN isnan(price_change_pct) THEN 'NaN' ELSE format('{:,.2f}', price_change_pct) END || '%' AS description
  FROM {{one_minute_bars}} WHERE price_change_pct < -10
)
