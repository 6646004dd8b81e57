SELECT *, 'price_manipulation' AS alert_type, 'high' AS severity,
       'Sharp price decline: ' || CASE WHEN isnan(price_change_pct) THEN 'NaN' ELSE format('{:,.2f}', price_change_pct) END || '%' AS description
FROM {{one_minute_bars}}
WHERE price_change_pct < -15
