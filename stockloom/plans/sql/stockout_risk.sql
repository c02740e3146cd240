WITH positions AS (
    SELECT store_id, product_id, closing_stock,
           (SELECT list(sold) FROM fact_inventory past
            WHERE past.store_id = today.store_id AND past.product_id = today.product_id
              AND past.date > today.date - 28) AS recent,
           (SELECT coalesce(sum(o.quantity_ordered), 0)
            FROM fact_orders o LEFT JOIN fact_supplier_deliveries d USING (order_id)
            WHERE o.store_id = today.store_id AND o.product_id = today.product_id AND o.quantity_ordered > 0
              AND order_date <= today.date AND (actual_date IS NULL OR actual_date > today.date))::BIGINT AS on_order
    FROM fact_inventory today WHERE date = (SELECT max(date) FROM fact_inventory)
)
SELECT store_id, product_id, closing_stock, list_avg(recent) AS daily_rate,
       CASE WHEN daily_rate > 0 THEN closing_stock / daily_rate END AS days_of_cover, on_order,
       CASE WHEN base_lead_time_days >= 0 THEN base_lead_time_days END AS lead_days,
       (closing_stock + on_order) * list_count(recent) < list_sum(recent) * lead_days AS at_risk
FROM positions LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_supplier ON supplier_id = primary_supplier_id
