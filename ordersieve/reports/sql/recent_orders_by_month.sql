SELECT CAST(month(ts) AS INTEGER) AS month, count(*) AS count
FROM catalogued_orders
WHERE ts >= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY ALL
