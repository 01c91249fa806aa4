WITH recognised AS (
    SELECT order_id, ts, CASE
        WHEN regexp_full_match(ts, ' *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *') THEN 'padded'
        WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z?') THEN 'iso_8601'
        WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d+') THEN 'fraction'
        WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d') THEN 'date_only'
        WHEN regexp_full_match(ts, '\d\d/\d\d/\d{4} \d\d:\d\d') THEN 'day_first'
    END AS time_format
    FROM tagged_orders WHERE outcome = 'bad_timestamp'
)
SELECT *, CASE time_format
    WHEN 'padded' THEN try_strptime(trim(ts), '%Y-%m-%d %H:%M:%S')
    WHEN 'iso_8601' THEN try_strptime(split_part(rtrim(ts, 'Z'), '.', 1), '%Y-%m-%dT%H:%M:%S')
    WHEN 'fraction' THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S')
    WHEN 'date_only' THEN try_strptime(ts, '%Y-%m-%d')
    WHEN 'day_first' THEN try_strptime(ts, '%d/%m/%Y %H:%M')
END AS proposed_ts
FROM recognised
WHERE proposed_ts IS NOT NULL
