SELECT date_trunc('hour', sent_at) AS sent_hour, count(*) AS rows_in,
    count(*) FILTER (outcome = 'duplicate') AS duplicates,
    count(*) FILTER (outcome = 'bad_amount') AS bad_amounts,
    count(*) FILTER (outcome = 'bad_timestamp') AS bad_timestamps,
    count(*) FILTER (outcome = 'orphan') AS orphans,
    count(*) FILTER (outcome = 'clean') AS clean,
    count(*) FILTER (outcome = 'clean' AND sent_at > ts + INTERVAL 24 HOUR) AS late
FROM tagged_feed
GROUP BY ALL
