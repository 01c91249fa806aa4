WITH tallies(rule, rows_checked, violations) AS (
    SELECT 'order_id_unique', count(*), count(*) FILTER (copy_no > 1) FROM judged_orders
    UNION ALL
    SELECT 'amount_valid', count(*), count(*) FILTER (NOT amount_ok) FROM judged_orders
    UNION ALL
    SELECT 'ts_valid', count(*), count(*) - count(instant) FROM judged_orders
    UNION ALL
    SELECT 'customer_known', count(*),
        count(*) - count(*) FILTER (customer_id IN (SELECT customer_id FROM raw_customers))
    FROM raw_orders
    UNION ALL
    SELECT 'product_known', count(*), count(*) - count(*) FILTER (product_id IN (SELECT product_id FROM products))
    FROM raw_orders
    UNION ALL
    SELECT 'customer_id_unique', count(*), count(*) - (SELECT count(*) FROM clean_customers) FROM raw_customers
    UNION ALL
    SELECT 'signup_date_valid', count(*), count(*) - count(signup_day) FROM dated_customers
)
SELECT *, bool_and(passed) OVER () AS export_accepted
FROM (SELECT *, 100 * violations <= if(rule LIKE '%unique', 5, 2) * rows_checked AS passed FROM tallies)
