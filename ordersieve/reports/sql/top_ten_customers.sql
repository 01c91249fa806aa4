SELECT customer_id, name, CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue
FROM clean_orders JOIN clean_customers USING (customer_id)
GROUP BY ALL
ORDER BY revenue DESC, customer_id
LIMIT 10
