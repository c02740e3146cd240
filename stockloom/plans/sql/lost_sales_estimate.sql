WITH days AS (
    SELECT *, avg(sold) FILTER (stockout_flag IS NOT true) OVER (PARTITION BY store_id, product_id) AS usual
    FROM fact_inventory WHERE sold IS NOT NULL
)
SELECT store_id, product_id, count(*) AS stockout_days, usual AS normal_daily_units,
       sum(if(usual < sold, 0, usual - sold)) AS lost_units, lost_units * (selling_price - cost_price) AS lost_margin
FROM days LEFT JOIN dim_product USING (product_id)
WHERE stockout_flag GROUP BY store_id, product_id, usual, selling_price, cost_price
