-- uses: clean_sales, inventory_policy
WITH fitted AS (
    SELECT store_id, product_id, count(*) AS selling_days, list_reduce(
        list({level: units::DOUBLE, weight: 0e0, pull: 0e0, reach: 0e0} ORDER BY date),
        lambda s, y: {level: 0.3 * y.level + 0.7 * s.level, weight: 0.7 * s.weight,
                      pull: s.pull + s.weight * (y.level - s.level), reach: s.reach + s.weight * s.weight},
        {level: 0e0, weight: 1e0, pull: 0e0, reach: 0e0}) AS fit
    FROM (SELECT store_id, product_id, date, sum(quantity) AS units
          FROM clean_sales WHERE date IS NOT NULL GROUP BY ALL)
    GROUP BY store_id, product_id
)
SELECT store_id, product_id, selling_days, fit.level + fit.weight * fit.pull / fit.reach AS forecast_daily_demand,
       reorder_point AS static_reorder_point,
       forecast_daily_demand * base_lead_time_days + safety_stock AS forecast_reorder_point
FROM fitted JOIN inventory_policy USING (store_id, product_id)
