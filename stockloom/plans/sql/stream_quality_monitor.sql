SELECT load_date, store_id, count(*) AS raw_rows, count(*) FILTER (selling_price <= 0) AS invalid_prices,
       count(*) FILTER (quantity < 0) AS negative_quantities, count(*) - count(discount_pct) AS missing_discounts,
       count(*) FILTER (date IS NULL OR store_id IS NULL OR product_id IS NULL OR transaction_id IS NULL)
           AS incomplete_keys,
       count(*) FILTER (load_date - date > 1) AS late_rows
FROM fact_sales_raw GROUP BY load_date, store_id
