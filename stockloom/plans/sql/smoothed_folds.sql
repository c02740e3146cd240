-- uses: demand_features
-- Each product's smoothed level at the cutoff of each of six folds. The recursion starts from level 0;
-- the best starting level then follows from regressing its errors on the weight left of the start.
WITH series AS (
    SELECT fold_no, product_id,
           list({level: quantity::DOUBLE, weight: 0e0, pull: 0e0, reach: 0e0} ORDER BY date) AS observations
    FROM (SELECT *, unnest(generate_series(1, 6))::INT AS fold_no FROM demand_features)
    WHERE date <= (SELECT max(date) FROM demand_features) - 60 * fold_no
    GROUP BY fold_no, product_id
)
SELECT fold_no, product_id, fit.level + fit.weight * fit.pull / fit.reach AS level
FROM (
    SELECT *, list_reduce(
        observations,
        lambda s, y: {level: 0.3 * y.level + 0.7 * s.level, weight: 0.7 * s.weight,
                      pull: s.pull + s.weight * (y.level - s.level), reach: s.reach + s.weight * s.weight},
        {level: 0e0, weight: 1e0, pull: 0e0, reach: 0e0}) AS fit
    FROM series
)
