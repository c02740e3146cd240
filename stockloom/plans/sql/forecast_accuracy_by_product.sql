-- uses: forecast_moving_average, forecast_exp_smoothing
SELECT model_name, product_id, count(*) AS test_rows, count(forecast_demand) AS scored_rows,
       avg(abs(actual_demand - forecast_demand)) AS mae, sqrt(avg((actual_demand - forecast_demand) ** 2)) AS rmse,
       sum(abs(actual_demand - forecast_demand)) / nullif(sum(abs(actual_demand)), 0) AS wape
FROM (SELECT 'moving_average' AS model_name, * FROM forecast_moving_average
      UNION ALL SELECT 'exp_smoothing', * FROM forecast_exp_smoothing)
GROUP BY model_name, product_id
