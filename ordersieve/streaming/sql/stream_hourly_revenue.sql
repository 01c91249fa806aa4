SELECT date_trunc('hour', ts) AS order_hour, country, CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue, count(*) AS orders
FROM clean_feed
GROUP BY ALL
