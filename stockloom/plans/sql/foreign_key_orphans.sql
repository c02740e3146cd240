-- uses: calendar_dimension
WITH named AS (
    SELECT 'dim_product' AS child_table, 'primary_supplier_id' AS child_column, 'supplier' AS parent,
           primary_supplier_id AS id
    FROM dim_product
    UNION ALL SELECT 'fact_promotions', 'product_id', 'product', product_id FROM fact_promotions
    UNION ALL SELECT 'fact_sales_raw', 'product_id', 'product', product_id FROM fact_sales_raw
    UNION ALL SELECT 'fact_sales_raw', 'store_id', 'store', store_id FROM fact_sales_raw
    UNION ALL SELECT 'fact_sales_raw', 'promotion_id', 'promotion', nullif(promotion_id, '') FROM fact_sales_raw
    UNION ALL SELECT 'fact_sales_raw', 'date', 'date', date::VARCHAR FROM fact_sales_raw
    UNION ALL SELECT 'fact_inventory', 'product_id', 'product', product_id FROM fact_inventory
    UNION ALL SELECT 'fact_inventory', 'store_id', 'store', store_id FROM fact_inventory
    UNION ALL SELECT 'fact_orders', 'product_id', 'product', product_id FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'store_id', 'store', store_id FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'supplier_id', 'supplier', supplier_id FROM fact_orders
    UNION ALL SELECT 'fact_supplier_deliveries', 'supplier_id', 'supplier', supplier_id FROM fact_supplier_deliveries
    UNION ALL SELECT 'fact_supplier_deliveries', 'order_id', 'order', order_id FROM fact_supplier_deliveries
),
on_file AS (
    SELECT 'supplier' AS parent, supplier_id AS id FROM dim_supplier
    UNION ALL SELECT 'product', product_id FROM dim_product
    UNION ALL SELECT 'store', store_id FROM dim_store
    UNION ALL SELECT 'promotion', promotion_id FROM fact_promotions
    UNION ALL SELECT 'order', order_id FROM fact_orders
    UNION ALL SELECT 'date', date::VARCHAR FROM calendar_dimension
)
SELECT child_table, child_column, id AS missing_value, count(*) AS row_count
FROM named ANTI JOIN on_file USING (parent, id)
WHERE id IS NOT NULL
GROUP BY ALL
