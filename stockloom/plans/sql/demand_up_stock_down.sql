-- uses: clean_sales
WITH aged AS (
    SELECT *, (SELECT max(date) FROM fact_inventory) - date AS age
    FROM (FROM fact_inventory UNION ALL BY NAME FROM clean_sales)
)
SELECT store_id, product_id,
       coalesce(sum(quantity) FILTER (age BETWEEN 0 AND 89), 0)::BIGINT AS recent_demand,
       coalesce(sum(quantity) FILTER (age BETWEEN 90 AND 179), 0)::BIGINT AS prior_demand,
       avg(closing_stock) FILTER (age BETWEEN 0 AND 89) AS recent_avg_stock,
       avg(closing_stock) FILTER (age BETWEEN 90 AND 179) AS prior_avg_stock
FROM aged GROUP BY store_id, product_id
HAVING recent_demand > prior_demand AND recent_avg_stock < prior_avg_stock
