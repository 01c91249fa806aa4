WITH arrivals AS (
    SELECT customer_id, make_timestamp(epoch_us(min(sent_at))) AS recovered_at FROM customer_feed GROUP BY customer_id
)
SELECT orphan_orders.*, CASE WHEN recovered_at IS NULL THEN 'waiting' ELSE 'recovered' END AS status, recovered_at
FROM orphan_orders LEFT JOIN arrivals USING (customer_id)
