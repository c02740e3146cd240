SELECT * FROM fact_promotions WHERE product_id IS NOT NULL AND start_date <= end_date
