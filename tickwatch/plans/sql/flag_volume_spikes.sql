SELECT *, coalesce(total_volume > 50000, false) AS volume_spike,
       total_volume / 50000.0 AS volume_spike_ratio
FROM {{one_minute_bars}}
