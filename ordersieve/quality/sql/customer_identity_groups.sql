WITH RECURSIVE registrations AS (
    SELECT DISTINCT customer_id, nullif(lower(trim(name, ' ')), '') AS name,
        nullif(lower(trim(country, ' ')), '') AS country, nullif(lower(trim(signup_date, ' ')), '') AS signup_date
    FROM raw_customers
    WHERE customer_id IS NOT NULL
),
links AS (
    SELECT a.customer_id AS one_id, b.customer_id AS other_id
    FROM registrations a JOIN registrations b USING (name, country, signup_date)
),
reachable (customer_id, reached_id) AS (
    SELECT customer_id, customer_id FROM registrations
    UNION
    SELECT customer_id, other_id FROM reachable JOIN links ON reached_id = one_id
)
SELECT customer_id, min(reached_id) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY customer_id
