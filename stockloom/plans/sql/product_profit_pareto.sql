-- uses: clean_sales
SELECT *, row_number() OVER ranking AS rank_no, sum(profit) OVER ranking::DECIMAL(24, 2) AS cumulative_profit,
       sum(profit) OVER ranking / nullif(sum(profit) OVER (), 0) AS cumulative_share
FROM (SELECT product_id, coalesce(sum(profit), 0)::DECIMAL(24, 2) AS profit
      FROM clean_sales WHERE product_id IS NOT NULL GROUP BY product_id)
WINDOW ranking AS (ORDER BY profit DESC, product_id)
