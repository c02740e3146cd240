SELECT category, date_trunc('month', date)::DATE AS month_start,
       sum(sold::BIGINT * cost_price)::DECIMAL(32, 2) AS cost_of_goods_sold, count(DISTINCT date)::INT AS stock_days,
       sum(closing_stock::BIGINT * cost_price) / stock_days AS avg_stock_value,
       CASE WHEN avg_stock_value > 0 THEN cost_of_goods_sold / avg_stock_value END AS turnover
FROM fact_inventory JOIN dim_product USING (product_id)
WHERE sold IS NOT NULL AND closing_stock IS NOT NULL AND cost_price > 0
GROUP BY category, month_start
