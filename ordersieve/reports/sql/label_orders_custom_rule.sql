SELECT order_id, amount, CASE WHEN amount <= 50 THEN 'small' WHEN amount <= 200 THEN 'medium' ELSE 'large' END AS size
FROM clean_orders
