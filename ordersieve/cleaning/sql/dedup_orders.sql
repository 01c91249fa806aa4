SELECT order_id, customer_id, product_id, amount, ts, country
FROM numbered_orders
WHERE copy_no = 1
