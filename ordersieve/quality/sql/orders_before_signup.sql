WITH first_signups AS (
    SELECT customer_id, min(signup_day) AS first_signup_date FROM dated_customers GROUP BY ALL
)
SELECT customer_id, signup_day AS signup_date, first_signup_date,
    count(*) AS early_orders, CAST(sum(amount) AS DECIMAL(18, 2)) AS early_revenue,
    count(*) FILTER (CAST(ts AS DATE) < first_signup_date) AS unexplained_orders
FROM clean_orders JOIN clean_customers USING (customer_id) JOIN first_signups USING (customer_id)
WHERE CAST(ts AS DATE) < signup_day
GROUP BY customer_id, signup_day, first_signup_date
