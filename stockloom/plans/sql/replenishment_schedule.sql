-- uses: inventory_policy, stockout_risk
WITH RECURSIVE pairs AS (
    SELECT *, greatest(round(eoq), 1)::BIGINT AS lot, greatest(closing_stock, 0) + on_order AS opening
    FROM inventory_policy JOIN stockout_risk USING (store_id, product_id)
    WHERE closing_stock IS NOT NULL AND reorder_point IS NOT NULL AND eoq IS NOT NULL AND base_lead_time_days >= 1
),
days (store_id, product_id, k, stock_position, quantity_ordered, scheduled) AS (
    SELECT store_id, product_id, -1, 0::DOUBLE, 0::BIGINT, 0::BIGINT FROM pairs
    UNION ALL
    SELECT store_id, product_id, k + 1, opening + scheduled - (k + 1) * d_avg AS now,
           if(now < reorder_point, ceil((reorder_point - now) / lot)::BIGINT * lot, 0) AS ordered, scheduled + ordered
    FROM days JOIN pairs USING (store_id, product_id) WHERE k < 59
)
SELECT store_id, product_id, (SELECT max(date) FROM fact_inventory) + k AS order_date, supplier_id, stock_position,
       quantity_ordered, (quantity_ordered * cost_price)::DECIMAL(32, 2) AS order_cost,
       (SELECT max(date) FROM fact_inventory) + k + base_lead_time_days AS expected_delivery
FROM days JOIN pairs USING (store_id, product_id) WHERE quantity_ordered > 0
