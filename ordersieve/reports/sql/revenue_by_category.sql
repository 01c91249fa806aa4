SELECT category, CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue
FROM catalogued_orders
GROUP BY ALL
