-- uses: demand_features, smoothed_folds
WITH folds AS (
    SELECT fold_no::INT AS fold_no, (SELECT max(date) FROM demand_features) - 60 * fold_no::INT AS cutoff_date
    FROM generate_series(1, 6) AS numbers (fold_no)
),
forecasts AS (
    SELECT fold_no, cutoff_date, quantity, unnest(['moving_average', 'exp_smoothing']) AS model_name,
           unnest([roll_mean_30, level]) AS forecast
    FROM folds JOIN demand_features ON date > cutoff_date AND date <= cutoff_date + 60
    LEFT JOIN smoothed_folds USING (fold_no, product_id)
)
SELECT fold_no, model_name, cutoff_date, count(*) AS test_rows, count(forecast) AS scored_rows,
       avg(abs(quantity - forecast)) AS mae, sqrt(avg((quantity - forecast) ** 2)) AS rmse,
       sum(abs(quantity - forecast)) / nullif(sum(quantity), 0) AS wape
FROM forecasts GROUP BY fold_no, model_name, cutoff_date
