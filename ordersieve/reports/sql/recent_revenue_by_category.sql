SELECT category, CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue
FROM catalogued_orders
WHERE ts >= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY ALL
