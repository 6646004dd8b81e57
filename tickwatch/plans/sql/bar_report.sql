SELECT symbol, window_start, trade_count, format('{:,}', total_volume) AS volume,
       CASE WHEN isnan(avg_price) THEN 'NaN' ELSE format('{:,.2f}', avg_price) END AS avg_price, CASE WHEN isnan(price_change_pct) THEN 'NaN' ELSE format('{:,.2f}', price_change_pct) END AS "change_%",
       CASE WHEN isnan(volatility) THEN 'NaN' ELSE format('{:,.4f}', volatility) END AS volatility
FROM {{one_minute_bars}}
