SELECT alert_id, symbol, alert_type, severity, description,
       avg_price AS price, total_volume AS volume, price_change_pct AS threshold_value,
       detected_at,
       CASE WHEN volatility IS NULL
            THEN json_object('window_start', strftime(window_start, '%Y-%m-%dT%H:%M:%S'),
                             'window_end', strftime(window_end, '%Y-%m-%dT%H:%M:%S'),
                             'trade_count', trade_count)
            ELSE json_object('window_start', strftime(window_start, '%Y-%m-%dT%H:%M:%S'),
                             'window_end', strftime(window_end, '%Y-%m-%dT%H:%M:%S'),
                             'trade_count', trade_count, 'volatility', volatility)
       END::VARCHAR AS metadata
FROM {{bar_alerts}}
