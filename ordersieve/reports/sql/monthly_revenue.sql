SELECT CAST(month(ts) AS INTEGER) AS month, CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue
FROM clean_orders
WHERE year(ts) = 2025
GROUP BY ALL
