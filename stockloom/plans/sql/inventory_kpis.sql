SELECT store_id, product_id,
       (round(10 * sum(closing_stock) / count(closing_stock))::BIGINT * 0.1)::DECIMAL(12, 1) AS avg_inventory,
       sum(sold)::BIGINT AS total_units_sold,
       (round(10000 * count(*) FILTER (stockout_flag) / count(*))::INT * 0.0001)::DECIMAL(5, 4) AS stockout_rate
FROM fact_inventory GROUP BY ALL
