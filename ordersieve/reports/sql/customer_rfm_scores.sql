WITH buyers AS (
    SELECT customer_id,
        CAST((SELECT CAST(max(ts) AS DATE) FROM clean_orders) - CAST(max(ts) AS DATE) AS INTEGER) AS recency_days,
        count(*) AS orders, CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue
    FROM clean_orders
    GROUP BY customer_id
)
SELECT *,
    CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS f_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM buyers
