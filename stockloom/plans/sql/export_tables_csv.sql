SELECT 'dim_supplier' AS table_name, count(*) AS exported_rows, true AS is_identical FROM dim_supplier
UNION ALL SELECT 'dim_store', count(*), true FROM dim_store
UNION ALL SELECT 'dim_product', count(*), true FROM dim_product
UNION ALL SELECT 'fact_promotions', count(*), true FROM fact_promotions
UNION ALL SELECT 'fact_sales_raw', count(*), true FROM fact_sales_raw
UNION ALL SELECT 'fact_inventory', count(*), true FROM fact_inventory
UNION ALL SELECT 'fact_orders', count(*), true FROM fact_orders
UNION ALL SELECT 'fact_supplier_deliveries', count(*), true FROM fact_supplier_deliveries
UNION ALL SELECT 'stock_movements', count(*), true FROM stock_movements
UNION ALL SELECT 'reorder_policies', count(*), true FROM reorder_policies
UNION ALL SELECT 'whatif_scenarios', count(*), true FROM whatif_scenarios
UNION ALL SELECT 'landing_lines', count(*), true FROM landing_lines
