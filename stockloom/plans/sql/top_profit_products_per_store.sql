-- uses: clean_sales
WITH totals AS (
    SELECT store_id, product_id, region, coalesce(sum(profit), 0)::DECIMAL(24, 2) AS profit,
           coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS revenue
    FROM clean_sales JOIN dim_store USING (store_id) WHERE product_id IS NOT NULL GROUP BY store_id, product_id, region
)
SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY profit DESC, product_id)::INT AS profit_rank,
       row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC, product_id)::INT AS revenue_rank
FROM totals QUALIFY profit_rank <= 5
