-- uses: inventory_policy, latest_stock
-- The part of the replenishment decisions that is the same under every optimal order plan.
SELECT store_id, product_id, closing_stock, reorder_point,
       coalesce(closing_stock < reorder_point, false) AS below_reorder_point,
       coalesce(closing_stock > 2.5 * reorder_point, false) AS overstocked
FROM inventory_policy JOIN latest_stock USING (store_id, product_id)
