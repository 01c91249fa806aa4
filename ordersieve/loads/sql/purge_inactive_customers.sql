WITH remaining AS (
    SELECT customer_id FROM clean_orders WHERE ts >= '2024-07-01'
    UNION
    SELECT customer_id FROM dated_customers WHERE signup_day >= '2024-07-01'
    UNION
    SELECT NULL
)
SELECT customer_id, count(amount) AS orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS revenue
FROM (
    SELECT remaining.customer_id, amount FROM clean_orders LEFT JOIN remaining USING (customer_id)
    UNION ALL
    SELECT customer_id, NULL FROM remaining
)
GROUP BY customer_id
