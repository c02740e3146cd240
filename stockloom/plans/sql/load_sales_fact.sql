-- uses: clean_sales
SELECT * EXCLUDE (ingest_order) REPLACE (row_number() OVER (ORDER BY ingest_order) AS transaction_id) FROM clean_sales
