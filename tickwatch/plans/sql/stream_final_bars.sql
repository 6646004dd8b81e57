-- With every record in one micro-batch, the closed windows are those ending at or
-- before the greatest event time minus the 30-second watermark delay.
SELECT * FROM {{decoded_bars}}
WHERE window_end <= (SELECT max("timestamp") FROM {{decoded_trades}}) - INTERVAL 30 second
