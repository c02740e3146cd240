-- uses: policy_replays
SELECT store_id, product_id, service_level, reorder_point, count(*) FILTER (order_placed) AS orders_placed,
       count(*) FILTER (stockout_flag) AS stockout_days, sum(sold) / nullif(sum(demand), 0) AS fill_rate,
       avg(closing_stock) AS avg_stock
FROM policy_replays WHERE service_level IS NOT NULL GROUP BY ALL
