WITH key_values AS (
    SELECT 'sales_transaction' AS key_name, transaction_id AS id_value, NULL::DATE AS date, NULL::VARCHAR AS store_id,
           NULL::VARCHAR AS product_id, transaction_id IS NULL AS has_null
    FROM fact_sales_raw
    UNION ALL
    SELECT 'sales_day', NULL, date, store_id, product_id, date IS NULL OR store_id IS NULL OR product_id IS NULL
    FROM fact_sales_raw
    UNION ALL
    SELECT 'movement', movement_id, NULL, NULL, NULL, movement_id IS NULL FROM stock_movements
)
SELECT key_name, id_value, date, store_id, product_id, count(*) AS row_count, has_null
FROM key_values
GROUP BY key_name, id_value, date, store_id, product_id, has_null
HAVING count(*) > 1 OR has_null
