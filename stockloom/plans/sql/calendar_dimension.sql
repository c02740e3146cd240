-- uses: yearly_holidays
SELECT date, year(date)::INT AS year, month(date)::INT AS month, week(date)::INT AS week,
       dayname(date) AS day_of_week, isodow(date) >= 6 AS is_weekend,
       strftime(date, '%m-%d') IN (FROM yearly_holidays) AS is_holiday
FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM fact_inventory)
