SELECT h.symbol, i.sector, count(*) AS alerts, max(h.detected_at) AS last_detected
FROM alert_history h LEFT JOIN instruments i ON h.symbol = i.symbol
WHERE h.severity = 'high'
GROUP BY h.symbol, i.sector
