WITH medians AS (
    SELECT product_id, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM clean_orders
    GROUP BY product_id
)
SELECT order_id, product_id, amount, median_amount
FROM clean_orders JOIN medians USING (product_id)
WHERE amount > CAST(median_amount AS DECIMAL(30, 2)) * 10
