SELECT CASE WHEN amount <= 50 THEN 'small' WHEN amount <= 200 THEN 'medium' ELSE 'large' END AS size, count(*) AS count
FROM clean_orders
GROUP BY ALL
