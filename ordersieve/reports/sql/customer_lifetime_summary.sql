WITH favourites AS (
    SELECT customer_id, category AS top_category
    FROM catalogued_orders
    WHERE category IS NOT NULL
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(amount) DESC, category) = 1
)
SELECT customer_id, count(amount) AS orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS revenue,
    min(ts) AS first_ts, max(ts) AS last_ts, top_category
FROM clean_customers
LEFT JOIN clean_orders USING (customer_id)
LEFT JOIN favourites USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
