-- uses: checked_lines
WITH records AS (
    SELECT line_id, file_name, line_no, try_cast(fields[1] AS BIGINT) AS transaction_id,
           try_cast(fields[2] AS DATE) AS date, fields[3] AS store_id, fields[4] AS product_id,
           try_cast(fields[5] AS INT) AS quantity, try_cast(fields[6] AS DECIMAL(12, 2)) AS selling_price,
           try_cast(coalesce(fields[7], '0') AS DECIMAL(5, 4)) AS discount_pct,
           try_cast(fields[8] AS DECIMAL(14, 2)) AS revenue, try_cast(fields[9] AS DECIMAL(14, 2)) AS cost,
           try_cast(fields[10] AS DECIMAL(14, 2)) AS profit, fields[11] AS promotion_id
    FROM checked_lines WHERE feed = 'sales' AND is_good
)
SELECT * EXCLUDE (line_id) FROM records
QUALIFY row_number() OVER (PARTITION BY date, store_id, product_id, transaction_id
                           ORDER BY file_name, line_no, line_id) = 1
        AND selling_price > 0 AND quantity >= 0
