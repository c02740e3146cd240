-- uses: stock_ledger, promotion_days
WITH priced AS (
    SELECT date, store_id, product_id, sold, cost_price, promotion_id, coalesce(discount_pct, 0)::DECIMAL(5, 4) AS off,
           round(selling_price::DECIMAL(24, 2) * (1 - off), 2)::DECIMAL(14, 2) AS price
    FROM stock_ledger JOIN dim_product USING (product_id) LEFT JOIN promotion_days USING (product_id, date)
    WHERE sold > 0
)
SELECT row_number() OVER (ORDER BY date, product_id, store_id) AS transaction_id, date, store_id, product_id,
       sold AS quantity, price AS selling_price, off AS discount_pct, (price * sold)::DECIMAL(24, 2) AS revenue,
       (cost_price * sold)::DECIMAL(24, 2) AS cost, (revenue - cost)::DECIMAL(24, 2) AS profit, promotion_id
FROM priced
