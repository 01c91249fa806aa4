SELECT CAST(grouping(order_year, country, category) AS INTEGER) AS total_level, order_year, country, category,
    CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue, count(*) AS orders, count(DISTINCT customer_id) AS customers
FROM (SELECT *, CAST(year(ts) AS INTEGER) AS order_year FROM catalogued_orders)
GROUP BY CUBE (order_year, country, category)
HAVING count(*) > 0
