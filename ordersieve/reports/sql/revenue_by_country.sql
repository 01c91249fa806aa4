SELECT country, CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue, count(*) AS orders
FROM clean_orders
GROUP BY ALL
