-- uses: clean_sales
-- The promotion test without its p-value, for which SQL has no function.
WITH sides AS (
    SELECT if(promotion_id IS NULL, NULL, quantity) AS promoted, if(promotion_id IS NULL, quantity, NULL) AS other
    FROM clean_sales
),
moments AS (
    SELECT count(promoted) AS promo_rows, count(other) AS other_rows, avg(promoted) AS promo_mean,
           avg(other) AS other_mean, var_samp(promoted) / count(promoted) AS a, var_samp(other) / count(other) AS b
    FROM sides
)
SELECT * EXCLUDE (a, b),
       CASE WHEN a + b > 0 THEN (promo_mean - other_mean) / sqrt(a + b) END AS t_statistic,
       CASE WHEN a + b > 0 THEN (a + b) ** 2 / (a ** 2 / (promo_rows - 1) + b ** 2 / (other_rows - 1)) END AS dof
FROM moments
