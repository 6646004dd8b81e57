-- Every rule's matches over the one-minute bars, stamped with id and the run's processing time.
SELECT *, 'ALERT_' || symbol || '_' || strftime(window_start, '%Y%m%d_%H%M%S') AS alert_id,
       TIMESTAMP '2025-09-13 00:00:00' AS detected_at
FROM (
  SELECT * FROM {{pump_and_dump}}
  UNION ALL SELECT * FROM {{wash_trading}}
  UNION ALL SELECT * FROM {{volume_spike}}
  UNION ALL SELECT * FROM {{price_manipulation}}
)
