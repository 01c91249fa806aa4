WITH arrivals AS (
    SELECT customer_id, make_timestamp(epoch_us(min(sent_at))) AS arrived_at FROM customer_feed GROUP BY customer_id
)
SELECT order_id, customer_id, amount,
    CASE WHEN arrived_at <= sent_at + INTERVAL 24 HOUR THEN 'released' ELSE 'orphan' END AS status,
    CASE WHEN status = 'released' THEN greatest(sent_at, arrived_at) END AS released_at
FROM tagged_feed LEFT JOIN arrivals USING (customer_id)
WHERE outcome = 'orphan'
