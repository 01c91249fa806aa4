WITH steps (outcome, step) AS (
    VALUES ('duplicate', 1), ('bad_amount', 2), ('bad_timestamp', 3), ('orphan', 4), ('clean', 5)
),
at_every_step AS (
    SELECT country, money, step AS caught_at, unnest([1, 2, 3, 4, 5]) AS shown_at
    FROM tagged_orders JOIN steps USING (outcome)
)
SELECT country, outcome, step,
    count(*) FILTER (caught_at >= step) AS rows_in,
    count(*) FILTER (caught_at = step) AS row_count,
    CAST(coalesce(sum(money) FILTER (caught_at = step), 0) AS DECIMAL(18, 2)) AS amount
FROM at_every_step JOIN steps ON shown_at = step
GROUP BY country, outcome, step
