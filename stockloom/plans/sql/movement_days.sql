SELECT date, store_id, product_id, sum(if(demand > 0, demand, 0))::BIGINT AS demand,
       sum(if(received > 0, received, 0))::BIGINT AS received
FROM (SELECT DISTINCT ON (movement_id) * FROM stock_movements)
WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY date, store_id, product_id
