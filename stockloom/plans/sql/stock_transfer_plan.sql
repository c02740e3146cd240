-- uses: inventory_policy
WITH today AS (
    SELECT store_id, product_id, floor(greatest(closing_stock, 0) - 2.5 * reorder_point)::BIGINT AS offer,
           ceil(reorder_point - greatest(closing_stock, 0))::BIGINT AS need
    FROM inventory_policy JOIN fact_inventory USING (store_id, product_id)
    WHERE date = (SELECT max(date) FROM fact_inventory) AND closing_stock IS NOT NULL
),
givers AS (
    SELECT *, sum(offer) OVER (PARTITION BY product_id ORDER BY offer DESC, store_id) AS so_far FROM today WHERE offer > 0
),
takers AS (
    SELECT *, sum(need) OVER (PARTITION BY product_id ORDER BY need DESC, store_id) AS so_far FROM today WHERE need > 0
)
SELECT product_id, g.store_id AS from_store_id, t.store_id AS to_store_id,
       (least(g.so_far, t.so_far) - greatest(g.so_far - g.offer, t.so_far - t.need))::BIGINT AS units,
       g.offer AS offered_units, t.need AS needed_units
FROM givers g JOIN takers t USING (product_id) WHERE units > 0
