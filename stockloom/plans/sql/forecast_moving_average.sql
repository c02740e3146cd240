-- uses: demand_features
SELECT date, product_id, quantity AS actual_demand, roll_mean_30 AS forecast_demand
FROM demand_features WHERE data_split = 'test'
