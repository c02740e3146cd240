-- uses: inventory_policy, latest_stock
WITH candidates AS (
    SELECT store_id, product_id, p.cost_price::DOUBLE AS cost, 2 * eoq AS max_qty,
           (100 * (p.selling_price - p.cost_price)) / (100 * p.cost_price) AS margin_per_cost
    FROM inventory_policy JOIN latest_stock USING (store_id, product_id) JOIN dim_product p USING (product_id)
    WHERE eoq IS NOT NULL AND p.selling_price > p.cost_price AND closing_stock < reorder_point
),
queued AS (
    SELECT *, row_number() OVER queue::INT AS priority_no,
           2000000 / (SELECT count(DISTINCT store_id) FROM candidates) AS store_budget,
           coalesce(sum(cost * max_qty) OVER (queue ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS spent
    FROM candidates WINDOW queue AS (PARTITION BY store_id ORDER BY margin_per_cost DESC, product_id)
)
SELECT store_id, product_id, priority_no, store_budget,
       least(max_qty, greatest(store_budget - spent, 0) / cost) AS order_qty, order_qty * cost AS order_cost
FROM queued
