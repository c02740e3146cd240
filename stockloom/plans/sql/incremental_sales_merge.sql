-- uses: first_valid_sales
SELECT date, store_id, count(*) AS sale_rows, sum(quantity)::BIGINT AS units,
       coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS revenue, coalesce(sum(profit), 0)::DECIMAL(24, 2) AS profit,
       max(load_date) AS last_load_date
FROM first_valid_sales GROUP BY date, store_id
