WITH states AS (
    SELECT 'before' AS state, ts, country, amount FROM clean_orders
    UNION ALL SELECT 'after', ts, country, amount FROM clean_orders ANTI JOIN clean_feed USING (order_id)
    UNION ALL SELECT 'after', ts, country, amount FROM clean_feed
),
figures AS (
    SELECT CAST(date_trunc('month', ts) AS DATE) AS order_month, country,
        count(*) FILTER (state = 'before') AS orders_before,
        count(*) FILTER (state = 'after') AS orders_after,
        CAST(coalesce(sum(amount) FILTER (state = 'before'), 0) AS DECIMAL(18, 2)) AS revenue_before,
        CAST(coalesce(sum(amount) FILTER (state = 'after'), 0) AS DECIMAL(18, 2)) AS revenue_after
    FROM states
    GROUP BY ALL
)
SELECT *, orders_before <> orders_after OR revenue_before <> revenue_after AS changed
FROM figures
