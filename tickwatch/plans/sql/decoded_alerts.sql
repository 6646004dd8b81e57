-- Alert topic records decoded into the ten payload fields; detected_at honours a zone suffix.
SELECT "partition", "offset", "timestamp" AS record_ts,
       CASE WHEN ok THEN json_extract_string(v, '$.alert_id') END AS alert_id,
       CASE WHEN ok THEN json_extract_string(v, '$.symbol') END AS symbol,
       CASE WHEN ok THEN json_extract_string(v, '$.alert_type') END AS alert_type,
       CASE WHEN ok THEN json_extract_string(v, '$.severity') END AS severity,
       CASE WHEN ok THEN json_extract_string(v, '$.description') END AS description,
       CASE WHEN ok AND json_type(v, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN json_extract(v, '$.price')::DOUBLE END AS price,
       CASE WHEN ok AND json_type(v, '$.volume') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(v, '$.volume') AS BIGINT) END AS volume,
       CASE WHEN ok AND json_type(v, '$.threshold_value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN json_extract(v, '$.threshold_value')::DOUBLE END AS threshold_value,
       CASE WHEN ok THEN
         CASE WHEN regexp_matches(json_extract_string(v, '$.detected_at'), '(Z|[+-]\d\d:?\d\d)$')
              THEN timezone('UTC', TRY_CAST(json_extract_string(v, '$.detected_at') AS TIMESTAMPTZ))
              ELSE TRY_CAST(json_extract_string(v, '$.detected_at') AS TIMESTAMP) END
       END AS detected_at,
       CASE WHEN ok THEN json_extract_string(v, '$.metadata') END AS metadata
FROM (
  SELECT *, CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS ok
  FROM (SELECT *, decode(value) AS v FROM alert_messages)
)
