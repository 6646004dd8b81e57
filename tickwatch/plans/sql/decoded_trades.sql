-- Trade topic records decoded: nine typed fields; bad fields NULL, non-objects all NULL.
SELECT "partition", "offset", "timestamp" AS record_ts,
       CASE WHEN ok THEN json_extract_string(v, '$.symbol') END AS symbol,
       CASE WHEN ok THEN json_extract_string(v, '$.symbol_full') END AS symbol_full,
       CASE WHEN ok THEN json_extract_string(v, '$.name') END AS name,
       CASE WHEN ok AND json_type(v, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN json_extract(v, '$.price')::DOUBLE END AS price,
       CASE WHEN ok AND json_type(v, '$.volume') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(v, '$.volume') AS BIGINT) END AS volume,
       CASE WHEN ok AND json_type(v, '$.price_change_pct') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN json_extract(v, '$.price_change_pct')::DOUBLE END AS price_change_pct,
       CASE WHEN ok THEN
         CASE WHEN regexp_matches(json_extract_string(v, '$.timestamp'), '(Z|[+-]\d\d:?\d\d)$')
              THEN timezone('UTC', TRY_CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMPTZ))
              ELSE TRY_CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMP) END
       END AS "timestamp",
       CASE WHEN ok THEN json_extract_string(v, '$.trade_id') END AS trade_id,
       CASE WHEN ok THEN json_extract_string(v, '$.anomaly_type') END AS anomaly_type
FROM (
  SELECT *, CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS ok
  FROM (SELECT *, decode(value) AS v FROM trade_messages)
)
