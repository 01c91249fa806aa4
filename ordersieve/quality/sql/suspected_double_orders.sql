SELECT order_id, lag(order_id) OVER alike AS previous_order_id, customer_id, product_id, amount,
    date_diff('second', lag(ts) OVER alike, ts) AS gap_seconds
FROM clean_orders
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id, product_id, amount ORDER BY ts, order_id)
QUALIFY gap_seconds <= 60
