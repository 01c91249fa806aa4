WITH counts AS (
    SELECT 'order_id' AS key_column, order_id AS id, NULL AS label, count(*) AS n FROM raw_orders GROUP BY order_id
    UNION ALL SELECT 'customer_id', customer_id, NULL, count(*) FROM raw_orders GROUP BY customer_id
    UNION ALL SELECT 'product_id', product_id, NULL, count(*) FROM raw_orders GROUP BY product_id
    UNION ALL SELECT 'country', NULL, country, count(*) FROM raw_orders GROUP BY country
)
SELECT key_column, count(*) AS n_keys, max(n) AS max_rows, median(n) AS median_rows,
    max(n) / median(n) AS skew_ratio, max(n) / sum(n) AS top_share,
    first(coalesce(CAST(id AS VARCHAR), label) ORDER BY n DESC, id NULLS LAST, label NULLS LAST) AS top_key
FROM counts
GROUP BY key_column
