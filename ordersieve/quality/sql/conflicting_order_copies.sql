SELECT order_id, count(*) AS copies, count(DISTINCT (customer_id, product_id, amount, ts, country)) AS versions,
    concat_ws(',',
        CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
        CASE WHEN count(DISTINCT [product_id]) > 1 THEN 'product_id' END,
        CASE WHEN count(DISTINCT [amount]) > 1 THEN 'amount' END,
        CASE WHEN count(DISTINCT [ts]) > 1 THEN 'ts' END,
        CASE WHEN count(DISTINCT [country]) > 1 THEN 'country' END
    ) AS differing_columns
FROM raw_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING versions > 1
