WITH monthly AS (
    SELECT country, CAST(date_trunc('month', ts) AS DATE) AS order_month, CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue
    FROM clean_orders
    GROUP BY ALL
),
compared AS (
    SELECT this.*, earlier.revenue AS earlier_revenue,
        date_diff('month', earlier.order_month, this.order_month) AS months_back
    FROM monthly this
    JOIN monthly earlier ON this.country IS NOT DISTINCT FROM earlier.country AND earlier.order_month <= this.order_month
)
SELECT country, order_month, revenue,
    CAST(sum(earlier_revenue) FILTER (months_back < month(order_month)) AS DECIMAL(18, 2)) AS year_to_date,
    CAST(revenue AS DOUBLE) / nullif(sum(earlier_revenue) FILTER (months_back = 1), 0) AS month_ratio,
    CAST(revenue AS DOUBLE) / nullif(sum(earlier_revenue) FILTER (months_back = 12), 0) AS year_ratio
FROM compared
GROUP BY country, order_month, revenue
