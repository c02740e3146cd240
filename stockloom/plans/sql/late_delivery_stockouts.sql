WITH late AS (
    SELECT o.supplier_id, actual_date - promised_date AS waited,
           (SELECT coalesce(list((date, store_id, product_id)), []) FROM fact_inventory stock
            WHERE stock.store_id = o.store_id AND stock.product_id = o.product_id AND stockout_flag
              AND date > promised_date AND date <= actual_date) AS stockouts
    FROM fact_orders o JOIN fact_supplier_deliveries USING (order_id)
    WHERE actual_date > promised_date AND o.supplier_id IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT supplier_id, count(*) AS late_deliveries, sum(waited)::BIGINT AS days_late,
       count(*) FILTER (len(stockouts) > 0) AS deliveries_with_stockout,
       len(list_distinct(flatten(list(stockouts)))) AS stockout_days
FROM late GROUP BY supplier_id
