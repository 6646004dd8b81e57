-- Feature sequences z-scaled per feature over all steps of all sequences (population deviation).
WITH seqs AS (SELECT * FROM {{feature_sequences}}),
cells AS (
  SELECT unnest(step) AS v, generate_subscripts(step, 1) AS f
  FROM (SELECT unnest(sequence) AS step FROM seqs)
),
stats AS (
  SELECT list(m ORDER BY f) AS means, list(s ORDER BY f) AS sds
  FROM (SELECT f, avg(v) AS m, stddev_pop(v) AS s FROM cells GROUP BY f)
)
SELECT symbol, end_date,
       list_transform(sequence, lambda step: list_transform(step, lambda v, i:
         CASE WHEN sds[i] = 0 THEN v - means[i] ELSE (v - means[i]) / sds[i] END)) AS sequence
FROM seqs, stats
