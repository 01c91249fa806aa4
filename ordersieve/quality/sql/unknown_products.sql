SELECT product_id, count(*) AS orders, count(DISTINCT customer_id) AS customers,
    CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue
FROM clean_orders ANTI JOIN products USING (product_id)
GROUP BY ALL
