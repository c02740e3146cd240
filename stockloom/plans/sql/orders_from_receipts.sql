-- uses: movement_days
SELECT printf('O%06d', row_number() OVER (ORDER BY date, product_id, store_id)) AS order_id,
       supplier_id, store_id, product_id,
       CASE WHEN base_lead_time_days >= 0 THEN date - base_lead_time_days END AS order_date,
       received AS quantity_ordered, date AS expected_delivery
FROM movement_days JOIN dim_product USING (product_id) JOIN dim_supplier ON supplier_id = primary_supplier_id
WHERE received > 0
