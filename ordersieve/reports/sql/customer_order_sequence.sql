SELECT order_id, customer_id, ts, row_number() OVER in_time AS order_no,
    date_diff('second', lag(ts) OVER in_time, ts) AS gap_seconds,
    CAST(sum(amount) OVER in_time AS DECIMAL(18, 2)) AS revenue_so_far
FROM clean_orders
WINDOW in_time AS (PARTITION BY customer_id ORDER BY ts, order_id NULLS LAST)
