SELECT primary_supplier_id AS supplier_id, category, count(*) AS product_count,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS category_share
FROM dim_product GROUP BY primary_supplier_id, category
