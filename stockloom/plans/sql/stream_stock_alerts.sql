-- uses: inventory_policy
WITH judged AS (
    SELECT date, store_id, product_id, closing_stock, reorder_point,
           CASE WHEN closing_stock < reorder_point THEN 'low' WHEN closing_stock > 2.5 * reorder_point THEN 'overstock'
                ELSE 'normal' END AS status
    FROM fact_inventory JOIN inventory_policy USING (store_id, product_id)
    WHERE closing_stock IS NOT NULL AND reorder_point IS NOT NULL
)
SELECT * EXCLUDE (status),
       lag(status, 1, 'normal') OVER (PARTITION BY store_id, product_id ORDER BY date) AS previous_status,
       status AS stock_status
FROM judged QUALIFY previous_status <> status
