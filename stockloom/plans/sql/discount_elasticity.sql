-- uses: clean_sales
SELECT product_id, count(*) AS sale_rows,
       CASE WHEN count(DISTINCT discount_pct) > 1 THEN regr_intercept(quantity, discount_pct) END AS base_quantity,
       CASE WHEN count(DISTINCT discount_pct) > 1 THEN regr_slope(quantity, discount_pct) END AS slope,
       CASE WHEN base_quantity >= 0.000001 THEN slope / base_quantity END AS elasticity
FROM clean_sales WHERE product_id IS NOT NULL GROUP BY product_id
