SELECT * FROM (
    SELECT country, upper(trim(country, ' ')) AS code, count(*) AS orders,
        CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue,
        CAST(sum(amount) AS DOUBLE) / nullif(sum(sum(amount)) OVER (PARTITION BY upper(trim(country, ' '))), 0) AS share
    FROM clean_orders
    GROUP BY country
)
WHERE country <> code
