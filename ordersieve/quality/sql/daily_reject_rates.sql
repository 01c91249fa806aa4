WITH daily AS (
    SELECT CAST(instant AS DATE) AS order_date, count(*) AS row_count, count(*) FILTER (outcome <> 'clean') AS rejected
    FROM tagged_orders
    GROUP BY ALL
)
SELECT *, rejected / row_count AS reject_rate,
    (
        SELECT sum(earlier.rejected) / sum(earlier.row_count)
        FROM daily earlier
        WHERE earlier.order_date BETWEEN daily.order_date - 28 AND daily.order_date - 1
    ) AS prior_rate
FROM daily
