-- The daily bars of the whole feed, each with the latest arrival among its archived trades.
SELECT * FROM {{daily_bars_from_trades}} JOIN (
  SELECT symbol, CAST(timezone('UTC', "timestamp") AS DATE) AS trade_date, timezone('UTC', max(ingested_at)) AS last_arrival
  FROM {{archive}} GROUP BY ALL
) USING (symbol, trade_date)
