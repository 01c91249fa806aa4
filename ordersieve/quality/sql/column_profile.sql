WITH columns (table_name, column_name, is_text) AS (
    VALUES
        ('raw_orders', 'order_id', false), ('raw_orders', 'customer_id', false), ('raw_orders', 'product_id', false),
        ('raw_orders', 'amount', false), ('raw_orders', 'ts', true), ('raw_orders', 'country', true),
        ('raw_customers', 'customer_id', false), ('raw_customers', 'name', true),
        ('raw_customers', 'country', true), ('raw_customers', 'signup_date', true),
        ('products', 'product_id', false), ('products', 'category', true), ('products', 'unit_price', false)
),
-- Every value as text, with negative zero made plain zero first.
cells AS (
    SELECT 'raw_orders' AS table_name, *
    FROM (
        SELECT CAST(COLUMNS(*) AS VARCHAR) FROM (SELECT * REPLACE (if(amount = 0, 0, amount) AS amount) FROM raw_orders)
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_customers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', *
    FROM (
        SELECT CAST(COLUMNS(*) AS VARCHAR)
        FROM (SELECT * REPLACE (if(unit_price = 0, 0, unit_price) AS unit_price) FROM products)
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
    count(cells.column_name) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
    CAST(max(length(cell)) FILTER (is_text) AS INTEGER) AS max_length
FROM columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
