SELECT symbol, alert_type, severity, CASE WHEN isnan(avg_price) THEN 'NaN' ELSE format('{:,.2f}', avg_price) END AS price,
       format('{:,}', total_volume) AS volume, description
FROM {{bar_alerts}}
