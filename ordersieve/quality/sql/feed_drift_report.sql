WITH sides AS (
    SELECT CAST(make_timestamp(epoch_us(sent_at)) AS DATE) AS load_date, amount, product_id, country FROM order_feed
    UNION ALL
    SELECT NULL, amount, product_id, country FROM raw_orders
),
counts AS (
    SELECT load_date, 'amount' AS column_name, amount AS number, NULL AS label, count(*) AS n
    FROM sides WHERE isfinite(amount) GROUP BY ALL
    UNION ALL
    SELECT load_date, 'product_id', NULL, CAST(product_id AS VARCHAR), count(*)
    FROM sides WHERE product_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT load_date, 'country', NULL, country, count(*) FROM sides WHERE country IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT DISTINCT load_date, unnest(['amount', 'product_id', 'country']) AS column_name
    FROM sides WHERE load_date IS NOT NULL
),
paired AS (
    SELECT grid.load_date, grid.column_name, number, label,
        coalesce(sum(n) FILTER (counts.load_date IS NOT NULL), 0) AS seen,
        coalesce(sum(n) FILTER (counts.load_date IS NULL), 0) AS expected
    FROM grid LEFT JOIN counts
        ON grid.column_name = counts.column_name AND coalesce(counts.load_date = grid.load_date, true)
    GROUP BY ALL
),
gaps AS (
    SELECT *, seen * sum(expected) OVER whole - expected * sum(seen) OVER whole AS gap FROM paired
    WINDOW whole AS (PARTITION BY load_date, column_name)
)
SELECT load_date, column_name, CAST(sum(seen) AS BIGINT) AS n_values, CAST(sum(expected) AS BIGINT) AS baseline_values,
    if(column_name = 'amount', max(abs(running_gap)), sum(abs(gap)) / 2)
        / nullif(sum(seen) * sum(expected), 0) AS distance
FROM (SELECT *, sum(gap) OVER (PARTITION BY load_date, column_name ORDER BY number) AS running_gap FROM gaps)
GROUP BY load_date, column_name
