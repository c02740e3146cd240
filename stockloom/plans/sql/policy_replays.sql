-- uses: movement_days
-- Every day of every replay: under the planner's own reorder point where service_level is null, and
-- under the formula for each service level, whose standard normal quantile is z.
WITH RECURSIVE levels (service_level, z) AS (
    VALUES (NULL, NULL), (0.80, 0.8416212335729144), (0.90, 1.2815515655446008), (0.95, 1.6448536269514722),
           (0.99, 2.3263478740408408)
),
days AS MATERIALIZED (
    SELECT store_id, product_id, date, coalesce(demand, 0) AS demand
    FROM (SELECT store_id, product_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
          FROM movement_days GROUP BY store_id, product_id)
    LEFT JOIN movement_days USING (store_id, product_id, date)
),
habits AS (
    SELECT store_id, product_id, min(date) AS first_date, avg(demand) AS mean, stddev_samp(demand) AS deviation
    FROM days GROUP BY store_id, product_id
),
evenings AS (
    SELECT store_id, product_id, service_level, order_qty, lead_days,
           if(z IS NULL, reorder_point, mean * lead_days + z * deviation * sqrt(lead_days)) AS reorder_point,
           first_date - 1 AS date, NULL::BIGINT AS demand, NULL::BIGINT AS opening_stock, 0::BIGINT AS received,
           initial_stock::BIGINT AS closing_stock, false AS order_placed, 0 AS days_to_wait
    FROM habits JOIN reorder_policies USING (store_id, product_id) JOIN levels ON z IS NULL OR deviation IS NOT NULL
    WHERE initial_stock >= 0 AND reorder_point IS NOT NULL AND order_qty >= 1 AND lead_days >= 1
    UNION ALL
    SELECT e.store_id, e.product_id, service_level, order_qty, lead_days, reorder_point, d.date, d.demand,
           closing_stock, if(days_to_wait = 1, order_qty, 0) AS arriving,
           closing_stock - least(d.demand, closing_stock) + arriving AS remaining,
           remaining < reorder_point AND days_to_wait <= 1 AS ordering,
           if(ordering, lead_days, greatest(days_to_wait - 1, 0))
    FROM evenings e JOIN days d ON d.store_id = e.store_id AND d.product_id = e.product_id AND d.date = e.date + 1
)
SELECT *, least(demand, opening_stock) AS sold, demand > opening_stock AS stockout_flag
FROM evenings WHERE demand IS NOT NULL
