-- uses: stock_ledger
SELECT store_id, product_id, max(date) AS last_date, arg_max(closing_stock, date) AS closing_stock,
       sum(sold)::BIGINT AS units_sold, sum(demand - sold)::BIGINT AS units_lost,
       count(*) FILTER (stockout_flag) AS stockout_days
FROM stock_ledger GROUP BY store_id, product_id
