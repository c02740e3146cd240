-- uses: policy_replays
SELECT date, store_id, product_id, demand, opening_stock, received, sold, closing_stock, stockout_flag, order_placed
FROM policy_replays WHERE service_level IS NULL
