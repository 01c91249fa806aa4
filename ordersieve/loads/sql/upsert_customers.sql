WITH winners AS (
    SELECT *
    FROM (SELECT * FROM raw_customers UNION ALL SELECT * EXCLUDE (sent_at) FROM customer_feed)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY signup_date DESC NULLS LAST, name NULLS LAST, country NULLS LAST
    ) = 1
)
SELECT winners.*, CASE
    WHEN was_stored IS NULL THEN 'inserted'
    WHEN (winners.name, winners.country, winners.signup_date)
        IS DISTINCT FROM (stored.name, stored.country, stored.signup_date) THEN 'updated'
    ELSE 'unchanged' END AS status
FROM winners
LEFT JOIN (SELECT *, true AS was_stored FROM clean_customers) stored
    ON winners.customer_id IS NOT DISTINCT FROM stored.customer_id
