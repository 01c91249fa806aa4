WITH pairs AS (
    SELECT clean_customers.country AS customer_country, clean_orders.country AS order_country,
        count(*) AS orders, CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue
    FROM clean_orders JOIN clean_customers USING (customer_id)
    GROUP BY ALL
)
SELECT *, CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER (PARTITION BY customer_country), 0) AS share
FROM pairs
