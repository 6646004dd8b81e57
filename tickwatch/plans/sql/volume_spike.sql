SELECT *, 'volume_spike' AS alert_type, 'medium' AS severity,
       'Volume spike detected: ' || format('{:,}', total_volume) || ' trades' AS description
FROM {{one_minute_bars}}
WHERE total_volume > 1000000
