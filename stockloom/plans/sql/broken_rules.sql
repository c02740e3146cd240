-- One row per raw row and rule that it breaks. row_key identifies the row within its table.
WITH texts AS (
    SELECT 'dim_supplier' AS table_name, supplier_id AS row_key,
           MAP {'supplier_id': supplier_id, 'supplier_name': supplier_name, 'category': category} AS cells
    FROM dim_supplier
    UNION ALL SELECT 'dim_store', store_id,
           MAP {'store_id': store_id, 'city': city, 'region': region, 'store_type': store_type}
    FROM dim_store
    UNION ALL SELECT 'dim_product', product_id,
           MAP {'product_id': product_id, 'product_name': product_name, 'category': category,
                'subcategory': subcategory, 'brand': brand, 'primary_supplier_id': primary_supplier_id}
    FROM dim_product
    UNION ALL SELECT 'fact_promotions', promotion_id,
           MAP {'promotion_id': promotion_id, 'product_id': product_id, 'campaign_type': campaign_type,
                'channel': channel}
    FROM fact_promotions
    UNION ALL SELECT 'fact_sales_raw', ingest_order::VARCHAR,
           MAP {'store_id': store_id, 'product_id': product_id, 'promotion_id': promotion_id}
    FROM fact_sales_raw
    UNION ALL SELECT 'fact_inventory', concat_ws('|', date, store_id, product_id),
           MAP {'store_id': store_id, 'product_id': product_id}
    FROM fact_inventory
    UNION ALL SELECT 'fact_orders', order_id,
           MAP {'order_id': order_id, 'supplier_id': supplier_id, 'store_id': store_id, 'product_id': product_id}
    FROM fact_orders
    UNION ALL SELECT 'fact_supplier_deliveries', order_id, MAP {'order_id': order_id, 'supplier_id': supplier_id}
    FROM fact_supplier_deliveries
),
cells AS (
    SELECT table_name, row_key, unnest(map_keys(cells)) AS column_name, unnest(map_values(cells)) AS cell FROM texts
)
SELECT table_name, row_key, column_name, 'not_null' AS rule_kind FROM cells
WHERE cell IS NULL AND column_name IN ('supplier_name', 'product_name')
UNION ALL SELECT table_name, row_key, column_name, 'length' FROM cells
WHERE length(cell) > CASE WHEN column_name = 'order_id' THEN 15
                          WHEN ends_with(column_name, '_id') THEN 10
                          WHEN column_name = 'supplier_name' THEN 100
                          WHEN column_name = 'product_name' THEN 150
                          WHEN column_name IN ('region', 'store_type') THEN 20 ELSE 50 END
UNION ALL SELECT 'dim_supplier', supplier_id, 'base_lead_time_days', 'range' FROM dim_supplier
WHERE base_lead_time_days < 0
UNION ALL SELECT 'dim_product', product_id, 'cost_price', 'range' FROM dim_product WHERE cost_price < 0
UNION ALL SELECT 'dim_product', product_id, 'selling_price', 'range' FROM dim_product WHERE selling_price < 0
UNION ALL SELECT 'fact_promotions', promotion_id, 'end_date', 'range' FROM fact_promotions WHERE end_date < start_date
UNION ALL SELECT 'fact_sales_raw', ingest_order::VARCHAR, 'quantity', 'range' FROM fact_sales_raw WHERE quantity < 0
UNION ALL SELECT 'fact_orders', order_id, 'quantity_ordered', 'range' FROM fact_orders WHERE quantity_ordered <= 0
