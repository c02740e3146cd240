SELECT store_id, product_id, date, opening_stock, received, sold, closing_stock, stockout_flag,
       (max(date) OVER () - date)::INT AS days_stale
FROM fact_inventory QUALIFY date = max(date) OVER (PARTITION BY store_id, product_id)
