-- Bars flagged by each rule against bars that hold a labelled trade.
WITH labelled AS (
  SELECT symbol, time_bucket(INTERVAL 1 minute, timezone('UTC', "timestamp")) AS window_start,
         bool_or(anomaly_type IS NOT NULL) AS anomalous
  FROM trade_ticks WHERE "timestamp" IS NOT NULL GROUP BY ALL
), flagged AS (
  SELECT symbol, window_start, list(alert_type) AS types FROM {{bar_alerts}} GROUP BY ALL
), bars AS (
  SELECT anomalous, coalesce(types, []) AS types
  FROM labelled l LEFT JOIN flagged f ON l.symbol IS NOT DISTINCT FROM f.symbol AND l.window_start = f.window_start
), counts AS (
  SELECT rule, count(*) FILTER (hit AND anomalous) AS true_positives, count(*) FILTER (hit AND NOT anomalous) AS false_positives,
         count(*) FILTER (NOT hit AND anomalous) AS false_negatives, count(*) FILTER (NOT hit AND NOT anomalous) AS true_negatives
  FROM (SELECT rule, anomalous, CASE rule WHEN 'any' THEN len(types) > 0 ELSE list_contains(types, rule) END AS hit
        FROM (VALUES ('pump_and_dump'), ('wash_trading'), ('volume_spike'), ('price_manipulation'), ('any')) r(rule) LEFT JOIN bars ON true)
  GROUP BY rule
)
SELECT *, (true_positives + true_negatives) / nullif(true_positives + false_positives + false_negatives + true_negatives, 0) AS accuracy,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_score,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall,
       2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0) AS f1_score
FROM counts
