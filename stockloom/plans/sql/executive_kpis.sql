-- uses: clean_sales, latest_stock
WITH on_hand AS (FROM latest_stock LEFT JOIN dim_product USING (product_id) WHERE closing_stock > 0),
totals AS (
    SELECT count(*) AS sale_rows, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS revenue, coalesce(sum(profit), 0)::DECIMAL(24, 2) AS profit
    FROM clean_sales
)
SELECT *, profit / nullif(revenue, 0) AS margin,
       (SELECT coalesce(sum(closing_stock), 0)::BIGINT FROM on_hand) AS stock_units,
       (SELECT coalesce(sum(closing_stock::BIGINT * cost_price), 0)::DECIMAL(24, 2) FROM on_hand WHERE cost_price > 0)
           AS stock_value,
       (SELECT coalesce(sum(closing_stock), 0)::BIGINT FROM on_hand WHERE days_stale > 0) AS stale_stock_units,
       (SELECT coalesce(sum(closing_stock::BIGINT * cost_price), 0)::DECIMAL(24, 2) FROM on_hand
        WHERE cost_price > 0 AND days_stale > 0) AS stale_stock_value,
       (SELECT (round(10000 * count(*) FILTER (stockout_flag) / nullif(count(*), 0))::INT * 0.0001)::DECIMAL(5, 4)
        FROM fact_inventory) AS stockout_rate,
       (SELECT (round(10000 * count(*) FILTER (actual_date <= promised_date) / nullif(count(*), 0))::INT
                * 0.0001)::DECIMAL(5, 4)
        FROM fact_supplier_deliveries) AS on_time_rate
FROM totals
