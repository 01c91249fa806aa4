WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines,
           coalesce(nullif(regexp_extract(source, '^\w+://([^/:?#]+)', 1), ''), source) AS site
    FROM documents
),
texts AS MATERIALIZED (FROM split),
repeated_triples AS (
    SELECT row_id, place
    FROM (SELECT row_id, unnest(range(1, len(words) - 1)) AS place,
                 unnest(list_transform(range(1, len(words) - 1), lambda i: words[i:i + 2])) AS triple FROM texts)
    QUALIFY count(*) OVER (PARTITION BY row_id, triple) > 1
),
repeats AS (
    SELECT row_id, count(DISTINCT word) AS n_repeat_words
    FROM (SELECT row_id, unnest([place, place + 1, place + 2]) AS word FROM repeated_triples)
    GROUP BY row_id
),
judged AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
           len(words) < 50 OR 100 * coalesce(repeats.n_repeat_words, 0) > 50 * len(words) AS base_failed,
           nullif(regexp_replace(lower(site), '^www\.', ''), '') AS host
    FROM texts LEFT JOIN repeats USING (row_id)
),
hosts AS (
    SELECT host, count(*) AS host_documents, count(*) FILTER (base_failed) AS host_failures,
           host_failures / host_documents AS rate
    FROM judged WHERE host IS NOT NULL GROUP BY host
),
moments AS (
    SELECT *, avg(rate) OVER () AS mean, var_samp(rate) OVER () AS spread, avg(1 / host_documents) OVER () AS noise
    FROM hosts
),
shrunk AS (
    SELECT *, (spread / (mean * (1 - mean)) - noise) / (1 - noise) AS correlation,
           CASE WHEN coalesce(spread, 0) = 0 OR noise = 1 THEN 2
                WHEN correlation <= 0 THEN 1000
                ELSE least(greatest(1 / correlation - 1, 2), 1000) END AS weight,
           round((host_failures + mean * weight) / (host_documents + weight), 9) AS host_failure_rate
    FROM moments
)
SELECT judged.* EXCLUDE (host), NOT base_failed AND NOT coalesce(host_failure_rate > 0.5, false) AS kept,
       host, host_documents, host_failures, host_failure_rate, coalesce(host_failure_rate > 0.5, false) AS host_failed
FROM judged LEFT JOIN shrunk USING (host)
