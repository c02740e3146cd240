-- uses: landed_fields
WITH cells AS (
    SELECT file_name, line_id, line_no, len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_no,
           unnest(fields) AS cell
    FROM landed_fields
),
headers AS (
    SELECT file_name, width, column_no, cell AS column_name FROM cells
    WHERE line_id IN (SELECT min(line_id) FROM landing_lines WHERE line_no = 1 GROUP BY file_name)
),
body AS (SELECT *, nullif(cell, '') AS content FROM cells WHERE line_no <> 1)
SELECT file_name, column_no, column_name,
       CASE WHEN count(content) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(content, '-?\d+'))
                 AND count(try_cast(content AS BIGINT)) = count(content) THEN 'bigint'
            WHEN bool_and(regexp_full_match(content, '-?\d+(\.\d+)?')) THEN 'double'
            WHEN bool_and(lower(content) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(regexp_full_match(content, '\d{4}-\d\d-\d\d') AND content >= '0001')
                 AND count(try_cast(content AS DATE)) = count(content) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(content) AS value_count, count(cell) - count(content) AS empty_count
FROM headers LEFT JOIN body USING (file_name, width, column_no)
GROUP BY file_name, column_no, column_name
