WITH waits (wait, seconds) AS (
    VALUES ('minute', 60), ('hour', 3600), ('day', 86400), ('week', 604800), ('month', 2592000), ('year', 31536000)
)
SELECT wait, count(order_id) AS orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS revenue,
    orders / (SELECT nullif(count(*), 0) FROM clean_feed) AS order_share,
    CAST(revenue AS DOUBLE) / (SELECT nullif(sum(amount), 0) FROM clean_feed) AS revenue_share
FROM waits LEFT JOIN clean_feed ON epoch_us(sent_at) - epoch_us(ts) <= CAST(seconds AS BIGINT) * 1000000
GROUP BY wait
