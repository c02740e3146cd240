-- uses: stock_positions, inventory_kpis
-- The part of the inventory risk summary that is the same under every optimal order plan.
SELECT store_id, count(*) AS pair_count, coalesce(sum(closing_stock), 0)::BIGINT AS current_stock,
       avg(stockout_rate) AS mean_stockout_rate, count(*) FILTER (below_reorder_point) AS below_reorder_pairs,
       count(*) FILTER (overstocked) AS overstocked_pairs
FROM stock_positions JOIN inventory_kpis USING (store_id, product_id) GROUP BY store_id
