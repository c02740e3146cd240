-- uses: stream_daily_product_demand
WITH eligible AS (
    SELECT product_id, date, quantity,
           lag(quantity, 1) OVER days AS lag_1, lag(quantity, 7) OVER days AS lag_7,
           lag(quantity, 14) OVER days AS lag_14, lag(quantity, 28) OVER days AS lag_28,
           avg(quantity) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll_mean_7,
           avg(quantity) OVER (days ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS roll_mean_14,
           avg(quantity) OVER (days ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS roll_mean_30,
           (isodow(date) - 1)::INT AS day_of_week, month(date)::INT AS month
    FROM stream_daily_product_demand
    WINDOW days AS (PARTITION BY product_id ORDER BY date)
    QUALIFY row_number() OVER days > 30
)
SELECT *, if(date <= max(date) OVER () - 60, 'train', 'test') AS data_split FROM eligible
