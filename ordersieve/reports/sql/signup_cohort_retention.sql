WITH members AS (
    SELECT customer_id, CAST(date_trunc('month', signup_day) AS DATE) AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM clean_customers
    WHERE customer_id IS NOT NULL AND signup_day IS NOT NULL
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, date_trunc('month', ts)) AS INTEGER) AS months_since,
    cohort_size, count(DISTINCT customer_id) AS active_customers, CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue,
    count(DISTINCT customer_id) / cohort_size AS retention
FROM clean_orders JOIN members USING (customer_id)
WHERE months_since >= 0
GROUP BY cohort_month, months_since, cohort_size
