-- Mean absolute difference of each scaled sequence from its per-feature step means.
WITH cells AS (
  SELECT symbol, end_date, unnest(step) AS v, generate_subscripts(step, 1) AS f
  FROM (SELECT symbol, end_date, unnest(sequence) AS step FROM {{scaled_sequences}})
)
SELECT symbol, end_date, avg(abs(v - m)) AS error
FROM (SELECT *, avg(v) OVER (PARTITION BY symbol, end_date, f) AS m FROM cells)
GROUP BY symbol, end_date
