WITH lines AS (
    SELECT 'orders' AS source, 'order_id,customer_id,product_id,amount,ts,country' AS header, * FROM order_csv_lines
    UNION ALL
    SELECT 'customers', 'customer_id,name,country,signup_date', * FROM customer_csv_lines
),
measured AS (
    SELECT *, line_no <> 1 AND replace(coalesce(line_text, ''), ' ', '') <> '' AS is_record,
        -- Every other stretch between double quotes lies outside them.
        len(string_split(array_to_string(list_slice(string_split(line_text, '"'), 1, -1, 2), ''), ','))
            - len(string_split(header, ',')) AS extra_cells
    FROM lines
)
SELECT source, file_name, count(*) FILTER (line_no = 1 AND line_text = header) > 0 AS header_ok,
    count(*) FILTER (is_record) AS records,
    count(*) FILTER (line_no <> 1 AND NOT is_record) AS blank_lines,
    count(*) FILTER (is_record AND line_text = header) AS repeated_headers,
    count(*) FILTER (is_record AND extra_cells < 0) AS short_records,
    count(*) FILTER (is_record AND extra_cells > 0) AS long_records
FROM measured
GROUP BY source, file_name
