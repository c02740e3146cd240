-- uses: inventory_policy, latest_stock
SELECT store_id, category, count(*) AS overstocked_pairs, sum(closing_stock - 2.5 * reorder_point) AS excess_units,
       sum((closing_stock - 2.5 * reorder_point) * if(p.cost_price > 0, p.cost_price, 0)) AS excess_capital
FROM inventory_policy JOIN latest_stock USING (store_id, product_id) JOIN dim_product p USING (product_id)
WHERE closing_stock > 2.5 * reorder_point
GROUP BY store_id, category
