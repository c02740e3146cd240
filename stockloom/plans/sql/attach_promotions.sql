-- uses: promotion_days
SELECT movement_id, date, store_id, product_id, demand, promotion_id,
       coalesce(discount_pct, 0)::DECIMAL(5, 4) AS discount_pct
FROM stock_movements LEFT JOIN promotion_days USING (product_id, date)
