WITH versions AS (
    SELECT customer_id, signup_day AS valid_from, name, country FROM dated_customers WHERE signup_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, signup_day ORDER BY name NULLS LAST, country NULLS LAST) = 1
)
SELECT order_id, o.customer_id, amount, ts, valid_from, name, v.country AS customer_country
FROM clean_orders o LEFT JOIN versions v ON o.customer_id = v.customer_id AND valid_from <= CAST(ts AS DATE)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY valid_from DESC) = 1
