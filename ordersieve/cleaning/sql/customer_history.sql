WITH versions AS (
    SELECT customer_id, signup_day AS valid_from, name, country
    FROM dated_customers
    WHERE customer_id IS NOT NULL AND signup_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, signup_day ORDER BY name NULLS LAST, country NULLS LAST) = 1
)
SELECT customer_id, valid_from, lead(valid_from) OVER in_time AS valid_to,
    CAST(row_number() OVER in_time AS INTEGER) AS version_no, name, country
FROM versions
WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from)
