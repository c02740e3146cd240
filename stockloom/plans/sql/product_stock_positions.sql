-- uses: stock_positions, inventory_kpis
-- The part of the inventory risk by product that is the same under every optimal order plan.
SELECT product_id, category, count(*) AS pair_count, coalesce(sum(closing_stock), 0)::BIGINT AS current_stock,
       avg(stockout_rate) AS mean_stockout_rate, count(*) FILTER (below_reorder_point) AS below_reorder_pairs,
       coalesce(sum(reorder_point - closing_stock) FILTER (below_reorder_point), 0) AS shortfall_units,
       count(*) FILTER (overstocked) AS overstocked_pairs,
       coalesce(sum(closing_stock - 2.5 * reorder_point) FILTER (overstocked), 0) AS excess_units
FROM stock_positions JOIN inventory_kpis USING (store_id, product_id) JOIN dim_product USING (product_id)
GROUP BY product_id, category
