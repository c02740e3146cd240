-- uses: clean_sales
SELECT count(promotion_id) AS promo_rows,
       avg(quantity) FILTER (promotion_id IS NOT NULL) AS promo_mean_quantity,
       count(*) - count(promotion_id) AS other_rows,
       avg(quantity) FILTER (promotion_id IS NULL) AS other_mean_quantity,
       (SELECT avg(100 * stockout_flag::INT) FROM fact_inventory) AS stockout_percent
FROM clean_sales
