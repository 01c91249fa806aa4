SELECT order_id, customer_id, product_id, amount, ts, country,
    CASE WHEN amount IS NULL THEN 'missing' WHEN amount <= 0 THEN 'not_positive' ELSE 'out_of_range' END AS fault
FROM judged_orders
WHERE copy_no = 1 AND NOT amount_ok
