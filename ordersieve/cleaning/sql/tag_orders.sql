SELECT order_id, customer_id, product_id, amount, ts, country, outcome FROM tagged_orders
