WITH buyers AS (
    SELECT customer_id, CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue FROM clean_orders GROUP BY ALL
)
SELECT *, row_number() OVER best_first AS place,
    CAST(sum(revenue) OVER best_first AS DECIMAL(18, 2)) AS cumulative_revenue,
    CAST(sum(revenue) OVER best_first AS DOUBLE) / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM buyers
WINDOW best_first AS (ORDER BY revenue DESC, customer_id)
