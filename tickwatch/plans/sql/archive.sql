-- The trade archive: per non-NULL trade_id, the delivery with the latest ingested_at.
-- Deliveries tied on arrival are one delivery; if their fields differ, the greatest
-- row wins, compared on symbol, price, volume and event time first, then on the
-- other columns in table order (NULL lowest).
SELECT * FROM trade_ticks WHERE trade_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY trade_id
  ORDER BY ingested_at DESC, symbol DESC NULLS LAST, price DESC NULLS LAST,
           volume DESC NULLS LAST, "timestamp" DESC NULLS LAST, symbol_full DESC NULLS LAST,
           name DESC NULLS LAST, price_change_pct DESC NULLS LAST,
           anomaly_type DESC NULLS LAST) = 1
