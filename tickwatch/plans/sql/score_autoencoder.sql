WITH e AS (SELECT * FROM {{stand_in_errors}})
SELECT symbol, end_date, error, error > (SELECT quantile_cont(error, 0.99) FROM e) AS is_anomaly FROM e
