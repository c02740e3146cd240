SELECT * REPLACE (coalesce(discount_pct, 0)::DECIMAL(5, 4) AS discount_pct, nullif(promotion_id, '') AS promotion_id)
FROM fact_sales_raw
WHERE selling_price > 0 AND quantity >= 0
  AND ingest_order IN (SELECT min(ingest_order) FROM fact_sales_raw GROUP BY date, store_id, product_id, transaction_id)
