SELECT
    (SELECT count(*) FROM raw_orders) AS orders_start,
    count(*) FILTER (outcome = 'duplicate') AS duplicates_removed,
    count(*) FILTER (outcome = 'bad_amount') AS bad_amounts_removed,
    count(*) FILTER (outcome = 'bad_timestamp') AS bad_timestamps_removed,
    count(*) FILTER (outcome = 'orphan') AS orphans_set_aside,
    count(*) FILTER (outcome = 'clean') AS clean_orders,
    (SELECT count(*) FROM raw_customers) AS customers_start,
    (SELECT count(*) FROM raw_customers) - (SELECT count(*) FROM clean_customers) AS customer_dupes_removed,
    (SELECT count(*) FROM clean_customers) AS clean_customers,
    (SELECT count(*) FROM products) AS products_start,
    count(*) = (SELECT count(*) FROM raw_orders) AS reconciled
FROM tagged_orders
