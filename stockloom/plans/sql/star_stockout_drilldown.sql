-- uses: clean_sales, broken_rules, inventory_kpis
-- A pair's stock rows are all loaded or all rejected, so its stockout rate is that of the raw ledger.
WITH broken AS (SELECT DISTINCT table_name || ':' || row_key AS row_name FROM broken_rules),
suppliers AS (SELECT supplier_id FROM dim_supplier WHERE 'dim_supplier:' || supplier_id NOT IN (FROM broken)),
stores AS (SELECT store_id, region FROM dim_store WHERE 'dim_store:' || store_id NOT IN (FROM broken)),
products AS (
    SELECT product_id, category FROM dim_product
    WHERE 'dim_product:' || product_id NOT IN (FROM broken)
      AND (primary_supplier_id IS NULL OR primary_supplier_id IN (FROM suppliers))
),
promotions AS (
    SELECT promotion_id FROM fact_promotions
    WHERE 'fact_promotions:' || promotion_id NOT IN (FROM broken)
      AND (product_id IS NULL OR product_id IN (SELECT product_id FROM products))
),
sales AS (FROM clean_sales WHERE promotion_id IS NULL OR promotion_id IN (FROM promotions)),
period AS (FROM fact_inventory WHERE date > (SELECT max(date) FROM fact_inventory) - 28)
SELECT date, store_id, product_id, region, category, closing_stock, stockout_flag, count(ingest_order) AS sale_rows,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS revenue,
       stockout_rate AS pair_stockout_rate
FROM period
SEMI JOIN (FROM period WHERE stockout_flag) flagged USING (store_id, product_id)
JOIN stores USING (store_id) JOIN products USING (product_id) JOIN inventory_kpis USING (store_id, product_id)
LEFT JOIN sales USING (date, store_id, product_id)
GROUP BY ALL
