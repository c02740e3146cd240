-- uses: movement_days
WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY date) AS day_no FROM movement_days
),
openings AS (
    SELECT store_id, product_id, day_no, if(initial_stock > 0, initial_stock, 0)::BIGINT AS opening_stock
    FROM days LEFT JOIN reorder_policies USING (store_id, product_id) WHERE day_no = 1
    UNION ALL
    SELECT store_id, product_id, day_no + 1, opening_stock - least(demand, opening_stock) + received
    FROM openings JOIN days USING (store_id, product_id, day_no)
)
SELECT date, store_id, product_id, demand, opening_stock, received, least(demand, opening_stock) AS sold,
       opening_stock - sold + received AS closing_stock, demand > opening_stock AS stockout_flag
FROM days JOIN openings USING (store_id, product_id, day_no)
