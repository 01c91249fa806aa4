WITH totals AS (
    SELECT CAST(year(ts) AS INTEGER) AS order_year, clean_orders.country, customer_id, name,
        CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue
    FROM clean_orders JOIN clean_customers USING (customer_id)
    GROUP BY ALL
)
SELECT order_year, country,
    CAST(row_number() OVER (PARTITION BY order_year, country ORDER BY revenue DESC, customer_id) AS INTEGER) AS place,
    customer_id, name, revenue
FROM totals
QUALIFY place <= 10
