-- uses: demand_features, smoothed_folds
SELECT date, product_id, quantity AS actual_demand, level AS forecast_demand
FROM demand_features LEFT JOIN (FROM smoothed_folds WHERE fold_no = 1) USING (product_id)
WHERE data_split = 'test'
