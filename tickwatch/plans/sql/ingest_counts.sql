SELECT count(*) AS "rows", count(anomaly_type) AS labelled FROM trade_ticks
