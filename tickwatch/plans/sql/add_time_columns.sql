SELECT *, TIMESTAMP '2025-09-13 00:00:00' AS processing_time,
       hour(timezone('UTC', "timestamp"))::INTEGER AS "hour",
       minute(timezone('UTC', "timestamp"))::INTEGER AS "minute"
FROM trade_ticks
