-- Feed lines in line_no order; a line is added unless its symbol or symbol_full is already taken.
WITH RECURSIVE cand AS (
  SELECT f.*, row_number() OVER (ORDER BY line_no) AS rn
  FROM instrument_feed f
  WHERE symbol IS NOT NULL AND symbol_full IS NOT NULL AND name IS NOT NULL
    AND length(symbol) <= 10 AND length(symbol_full) <= 20 AND length(name) <= 100
    AND symbol NOT IN (SELECT symbol FROM instruments)
    AND symbol_full NOT IN (SELECT symbol_full FROM instruments)
),
walk AS (
  SELECT 0::BIGINT AS rn, []::VARCHAR[] AS syms, []::VARCHAR[] AS fulls, []::BIGINT[] AS added
  UNION ALL
  SELECT c.rn,
         CASE WHEN ok THEN list_append(w.syms, c.symbol) ELSE w.syms END,
         CASE WHEN ok THEN list_append(w.fulls, c.symbol_full) ELSE w.fulls END,
         CASE WHEN ok THEN list_append(w.added, c.line_no) ELSE w.added END
  FROM walk w
  JOIN (SELECT *, true AS present FROM cand) c ON c.rn = w.rn + 1,
  LATERAL (SELECT NOT list_contains(w.syms, c.symbol) AND NOT list_contains(w.fulls, c.symbol_full) AS ok)
)
SELECT symbol, symbol_full, name, sector, base_price, volatility, created_at, updated_at FROM instruments
UNION ALL
SELECT symbol, symbol_full, name, sector, base_price, volatility,
       TIMESTAMPTZ '2025-09-13 00:00:00+00' AS created_at, TIMESTAMPTZ '2025-09-13 00:00:00+00' AS updated_at
FROM instrument_feed
WHERE line_no IN (SELECT unnest(added) FROM (SELECT added FROM walk ORDER BY rn DESC LIMIT 1))
