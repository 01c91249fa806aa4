WITH judged AS (
    SELECT CAST(sent_at AS DATE) AS load_date, amount,
        CASE WHEN order_id IN (SELECT order_id FROM raw_orders) THEN 'duplicate' ELSE outcome END AS outcome
    FROM tagged_feed
)
SELECT load_date, count(*) AS rows_in,
    count(*) FILTER (outcome = 'duplicate') AS duplicates,
    count(*) FILTER (outcome = 'bad_amount') AS bad_amounts,
    count(*) FILTER (outcome = 'bad_timestamp') AS bad_timestamps,
    count(*) FILTER (outcome = 'orphan') AS orphans,
    count(*) FILTER (outcome = 'clean') AS appended,
    CAST(coalesce(sum(amount) FILTER (outcome = 'clean'), 0) AS DECIMAL(18, 2)) AS appended_revenue
FROM judged
GROUP BY load_date
