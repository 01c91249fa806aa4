WITH spread AS (
    SELECT category, customer_id, amount, CAST(ts AS DATE) AS day, CAST(unnest(range(28)) AS INTEGER) AS days_later
    FROM catalogued_orders
)
SELECT category, day + days_later AS order_date,
    CAST(sum(amount) FILTER (days_later = 0) AS DECIMAL(18, 2)) AS revenue,
    CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue_28d,
    count(DISTINCT customer_id) AS buyers_28d
FROM spread
GROUP BY ALL
HAVING min(days_later) = 0
