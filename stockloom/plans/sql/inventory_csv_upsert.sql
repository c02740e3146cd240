-- uses: checked_lines
WITH recounts AS (
    SELECT try_cast(fields[1] AS DATE) AS date, fields[2] AS store_id, fields[3] AS product_id,
           try_cast(fields[4] AS INT) AS opening_stock, try_cast(fields[5] AS INT) AS received,
           try_cast(fields[6] AS INT) AS sold, try_cast(fields[7] AS INT) AS closing_stock,
           try_cast(fields[8] AS BOOLEAN) AS stockout_flag
    FROM checked_lines
    WHERE feed = 'inventory' AND is_good AND list_count(fields[1:3]) = 3
    QUALIFY line_id = max(line_id) OVER (PARTITION BY fields[1:3])
),
changes AS (FROM recounts EXCEPT FROM fact_inventory)
SELECT *, 'inserted' AS change_kind FROM changes ANTI JOIN fact_inventory USING (date, store_id, product_id)
UNION ALL SELECT *, 'updated' FROM changes SEMI JOIN fact_inventory USING (date, store_id, product_id)
UNION ALL SELECT *, 'unchanged' FROM fact_inventory ANTI JOIN changes USING (date, store_id, product_id)
