SELECT clean_orders.*, CAST(date_trunc('month', ts) AS DATE) AS order_month,
    name, clean_customers.country AS customer_country, signup_date, category
FROM clean_orders
JOIN clean_customers USING (customer_id)
LEFT JOIN products USING (product_id)
