-- uses: clean_sales
WITH headed AS (
    SELECT quantity, coalesce(revenue, 0) AS taken, coalesce(profit, 0) AS earned,
           unnest(['total', 'product', 'store', 'category', 'month']) AS breakdown,
           unnest([NULL, product_id, store_id, category, strftime(date, '%Y-%m')]) AS group_value
    FROM clean_sales LEFT JOIN dim_product USING (product_id)
)
SELECT breakdown, group_value, count(*) AS sale_rows, sum(quantity)::BIGINT AS units,
       sum(taken)::DECIMAL(24, 2) AS revenue, sum(earned)::DECIMAL(24, 2) AS profit,
       profit / nullif(revenue, 0) AS margin
FROM headed GROUP BY breakdown, group_value
