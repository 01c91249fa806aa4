WITH deliveries AS (
    SELECT *, CAST(sent_at AS DATE) AS day, outcome IN ('clean', 'orphan') AS is_accepted FROM tagged_feed
),
announcements AS (SELECT customer_id, CAST(make_timestamp(epoch_us(sent_at)) AS DATE) AS day FROM customer_feed),
arrivals AS (
    SELECT customer_id, min(day) AS known_from
    FROM (FROM announcements UNION ALL SELECT customer_id, DATE '-infinity' FROM raw_customers)
    WHERE customer_id IS NOT NULL GROUP BY customer_id
),
stored AS (
    SELECT amount, stored_from, stored_until, coalesce(known_from, DATE 'infinity') AS known_from
    FROM (
        SELECT o.customer_id, money AS amount, DATE '-infinity' AS stored_from,
            coalesce(day, DATE 'infinity') AS stored_until
        FROM tagged_orders o LEFT JOIN (FROM deliveries WHERE is_accepted) USING (order_id)
        WHERE o.outcome IN ('clean', 'orphan')
        UNION ALL
        SELECT customer_id, amount, day, DATE 'infinity' FROM deliveries WHERE is_accepted
    ) LEFT JOIN arrivals USING (customer_id)
)
SELECT *
FROM (SELECT day AS load_date FROM deliveries UNION SELECT day FROM announcements),
    LATERAL (
        SELECT count(*) AS rows_in, count(*) FILTER (outcome = 'duplicate') AS duplicates,
            count(*) FILTER (outcome LIKE 'bad%') AS rejected, count(*) FILTER (is_accepted) AS accepted
        FROM deliveries WHERE day = load_date
    ),
    LATERAL (SELECT count(*) AS customers FROM arrivals WHERE known_from <= load_date),
    LATERAL (
        SELECT count(*) FILTER (is_clean) AS clean_orders, count(*) FILTER (NOT is_clean) AS quarantined,
            CAST(coalesce(sum(amount) FILTER (is_clean), 0) AS DECIMAL(18, 2)) AS revenue
        FROM (
            SELECT amount, known_from <= load_date AS is_clean
            FROM stored WHERE stored_from <= load_date AND load_date < stored_until
        )
    )
