SELECT *, 'pump_and_dump' AS alert_type, 'high' AS severity,
       'Rapid price increase: ' || CASE WHEN isnan(price_change_pct) THEN 'NaN' ELSE format('{:,.2f}', price_change_pct) END || '% with volume: '
         || format('{:,}', total_volume) AS description
FROM {{one_minute_bars}}
WHERE price_change_pct > 15 AND total_volume > 100000
