-- uses: clean_sales
SELECT date, product_id, sum(quantity)::BIGINT AS quantity, count(*) AS sale_rows
FROM clean_sales WHERE date IS NOT NULL AND product_id IS NOT NULL GROUP BY date, product_id
