-- The cleaning steps that the definitions of all packages build on.
WITH numbered_orders AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY customer_id NULLS LAST, product_id NULLS LAST, amount NULLS LAST, ts NULLS LAST, country NULLS LAST
    ) AS copy_no
    FROM raw_orders
),
judged_orders AS (
    SELECT *,
        coalesce(amount > 0 AND amount < 1e16, false) AS amount_ok,
        TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18, 2)) AS money,
        CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN TRY_CAST(ts AS TIMESTAMP) END AS instant
    FROM numbered_orders
),
tagged_orders AS (
    SELECT *, CASE
        WHEN copy_no > 1 THEN 'duplicate'
        WHEN NOT amount_ok THEN 'bad_amount'
        WHEN instant IS NULL THEN 'bad_timestamp'
        WHEN customer_id IN (SELECT customer_id FROM raw_customers) THEN 'clean'
        ELSE 'orphan' END AS outcome
    FROM judged_orders
),
clean_orders AS (
    SELECT order_id, customer_id, product_id, money AS amount, instant AS ts, country
    FROM tagged_orders WHERE outcome = 'clean'
),
orphan_orders AS (
    SELECT order_id, customer_id, product_id, money AS amount, instant AS ts, country
    FROM tagged_orders WHERE outcome = 'orphan'
),
catalogued_orders AS (
    SELECT clean_orders.*, category FROM clean_orders JOIN products USING (product_id)
),
dated_customers AS (
    SELECT *,
        CASE WHEN regexp_full_match(signup_date, '\d{4}-\d\d-\d\d') THEN TRY_CAST(signup_date AS DATE) END AS signup_day
    FROM raw_customers
),
clean_customers AS (
    SELECT * FROM dated_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY signup_date DESC NULLS LAST, name NULLS LAST, country NULLS LAST
    ) = 1
),
judged_feed AS (
    SELECT *,
        row_number() OVER (PARTITION BY order_id) AS copy_no,
        coalesce(amount > 0 AND amount < 1e16, false) AS amount_ok,
        TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18, 2)) AS money,
        CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN TRY_CAST(ts AS TIMESTAMP) END AS instant
    FROM order_feed
),
tagged_feed AS (
    SELECT order_id, customer_id, product_id, money AS amount, instant AS ts, country,
        make_timestamp(epoch_us(sent_at)) AS sent_at,
        CASE
            WHEN copy_no > 1 THEN 'duplicate'
            WHEN NOT amount_ok THEN 'bad_amount'
            WHEN instant IS NULL THEN 'bad_timestamp'
            WHEN customer_id IN (SELECT customer_id FROM raw_customers) THEN 'clean'
            ELSE 'orphan' END AS outcome
    FROM judged_feed
),
clean_feed AS (
    SELECT * EXCLUDE (outcome) FROM tagged_feed WHERE outcome = 'clean'
)
