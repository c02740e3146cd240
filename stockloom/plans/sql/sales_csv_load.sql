-- uses: checked_lines
SELECT file_name, count(line_id) AS data_lines, count(*) FILTER (NOT is_good) AS bad_lines,
       min(line_no) FILTER (NOT is_good) AS first_bad_line,
       if(bad_lines = 0, data_lines, 0) AS loaded_rows,
       if(bad_lines = 0, coalesce(sum(try_cast(fields[5] AS INT)), 0), 0)::BIGINT AS loaded_units,
       if(bad_lines = 0, coalesce(sum(try_cast(fields[10] AS DECIMAL(14, 2))), 0), 0)::DECIMAL(24, 2) AS loaded_profit
FROM (SELECT DISTINCT feed, file_name FROM landing_lines WHERE feed = 'sales')
LEFT JOIN checked_lines USING (feed, file_name)
GROUP BY file_name
