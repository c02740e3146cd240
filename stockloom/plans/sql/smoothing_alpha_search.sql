-- uses: demand_features
-- A first pass finds each series' best starting level, and a second one its errors from that start.
WITH series AS (
    SELECT product_id, count(*) AS train_rows, unnest(generate_series(1, 9)) / 10 AS alpha,
           list({level: quantity::DOUBLE, weight: 0e0, pull: 0e0, reach: 0e0} ORDER BY date) AS observations
    FROM demand_features WHERE data_split = 'train' GROUP BY product_id HAVING count(*) >= 2
),
started AS (
    SELECT *, list_reduce(
        observations,
        lambda s, y: {level: s.level + alpha * (y.level - s.level), weight: (1 - alpha) * s.weight,
                      pull: s.pull + s.weight * (y.level - s.level), reach: s.reach + s.weight * s.weight},
        {level: 0e0, weight: 1e0, pull: 0e0, reach: 0e0}) AS trial
    FROM series
),
fitted AS (
    SELECT product_id, train_rows, alpha, list_reduce(
        [{level: y.level, error: 0e0} FOR y IN observations],
        lambda s, y: {level: s.level + alpha * (y.level - s.level), error: s.error + (y.level - s.level) ** 2},
        {level: trial.pull / trial.reach, error: 0e0}) AS fit
    FROM started
),
compared AS (SELECT *, min(fit.error) OVER (PARTITION BY product_id) AS least_error FROM fitted)
SELECT product_id, train_rows, min(alpha)::DECIMAL(2, 1) AS best_alpha, arg_min(fit.level, alpha) AS forecast_demand
FROM compared WHERE fit.error <= least_error + 1e-9 * (1 + least_error)
GROUP BY product_id, train_rows
