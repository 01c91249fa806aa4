WITH merged AS (
    SELECT * EXCLUDE (sent_at) FROM clean_feed
    UNION ALL
    SELECT * FROM clean_orders ANTI JOIN clean_feed USING (order_id)
)
SELECT merged.*, CASE
    WHEN stored.amount IS NULL THEN 'inserted'
    WHEN (merged.customer_id, merged.product_id, merged.amount, merged.ts, merged.country)
        IS DISTINCT FROM (stored.customer_id, stored.product_id, stored.amount, stored.ts, stored.country) THEN 'updated'
    ELSE 'unchanged' END AS status
FROM merged LEFT JOIN clean_orders stored ON merged.order_id IS NOT DISTINCT FROM stored.order_id
