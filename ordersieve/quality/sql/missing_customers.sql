SELECT customer_id, count(*) AS orders, CAST(sum(amount) AS DECIMAL(18, 2)) AS held_revenue,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM orphan_orders
GROUP BY ALL
