SELECT CAST(row_number() OVER (ORDER BY sum(amount) DESC, customer_id) AS INTEGER) AS place,
    customer_id, name, CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue
FROM clean_feed JOIN clean_customers USING (customer_id)
GROUP BY customer_id, name
QUALIFY place <= 10
