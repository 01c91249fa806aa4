SELECT clean_customers.country AS customer_country, CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue
FROM clean_orders JOIN clean_customers USING (customer_id)
GROUP BY ALL
