SELECT order_id, customer_id, product_id, amount, ts, country
FROM judged_orders
WHERE copy_no = 1 AND amount_ok AND instant IS NULL
