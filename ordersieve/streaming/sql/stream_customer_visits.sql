WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY customer_id ORDER BY ts, order_id) + INTERVAL 30 MINUTE AS after_pause
    FROM clean_feed
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY ts, order_id) AS visit_no
    FROM marked
)
SELECT customer_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS orders,
    CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue
FROM numbered
GROUP BY customer_id, visit_no
