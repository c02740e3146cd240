-- uses: clean_sales
WITH tills AS (
    SELECT date, store_id, product_id, sum(quantity)::BIGINT AS sales_units FROM clean_sales
    WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
)
SELECT date, store_id, product_id, sales_units, sold AS ledger_units,
       coalesce(sales_units, 0) - coalesce(sold, 0) AS difference,
       CASE WHEN stock.date IS NULL THEN 'no_stock_row' WHEN sales_units IS NULL THEN 'no_sale'
            ELSE 'units_differ' END AS mismatch_kind
FROM tills FULL JOIN fact_inventory stock USING (date, store_id, product_id)
WHERE difference <> 0
