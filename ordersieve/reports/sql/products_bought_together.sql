WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS own_baskets
    FROM (SELECT DISTINCT customer_id, CAST(ts AS DATE) AS day, product_id FROM catalogued_orders)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
    count(*) * (SELECT count(DISTINCT (customer_id, day)) FROM items) / (a.own_baskets * b.own_baskets) AS lift
FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.day = b.day AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.own_baskets, b.own_baskets
HAVING count(*) >= 2
