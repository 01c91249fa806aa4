WITH totals AS (
    SELECT CAST(date_trunc('month', ts) AS DATE) AS order_month, category, product_id,
        CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue
    FROM catalogued_orders
    GROUP BY ALL
)
SELECT order_month, category,
    CAST(row_number() OVER (PARTITION BY order_month, category ORDER BY revenue DESC, product_id) AS INTEGER) AS place,
    product_id, revenue,
    CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER (PARTITION BY order_month, category), 0) AS share
FROM totals
QUALIFY place <= 3
