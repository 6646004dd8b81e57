SELECT * FROM (
  SELECT *, row_number() OVER (ORDER BY detected_at DESC NULLS LAST, alert_id NULLS FIRST, alert_type NULLS FIRST)::INTEGER AS "rank"
  FROM {{latest_alerts}}
  ORDER BY detected_at DESC NULLS LAST, alert_id NULLS FIRST, alert_type NULLS FIRST
  LIMIT 50
) WHERE severity = 'high'
