SELECT country, category, CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue
FROM catalogued_orders
GROUP BY country, category
QUALIFY row_number() OVER (PARTITION BY country ORDER BY revenue DESC, category NULLS LAST) = 1
