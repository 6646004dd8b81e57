SELECT * FROM {{one_minute_bars}}
