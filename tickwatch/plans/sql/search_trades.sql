SELECT *, row_number() OVER (ORDER BY "timestamp" DESC NULLS LAST, trade_id NULLS FIRST)::INTEGER AS "rank"
FROM {{archive}}
ORDER BY "timestamp" DESC NULLS LAST, trade_id NULLS FIRST
LIMIT 100
