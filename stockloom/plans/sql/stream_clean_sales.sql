-- uses: first_valid_sales
SELECT * FROM first_valid_sales
