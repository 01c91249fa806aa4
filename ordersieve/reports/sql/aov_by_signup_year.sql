SELECT CAST(year(signup_day) AS INTEGER) AS signup_year,
    CAST((CAST(sum(amount) * 200 AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_order_value
FROM clean_orders JOIN clean_customers USING (customer_id)
GROUP BY ALL
