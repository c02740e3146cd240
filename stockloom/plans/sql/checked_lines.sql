-- uses: landed_fields
-- Every data line of the sales and inventory feeds, and whether it fits its feed's columns.
WITH layouts (feed, kinds) AS (
    VALUES ('sales', ['long', 'date', 'text', 'text', 'int', 'price', 'fraction',
                      'amount', 'amount', 'amount', 'text']),
           ('inventory', ['date', 'text', 'text', 'int', 'int', 'int', 'int', 'flag'])
),
data_lines AS (SELECT * FROM landed_fields JOIN layouts USING (feed) WHERE line_no <> 1),
cells AS (SELECT line_id, unnest(fields) AS cell, unnest(kinds) AS kind FROM data_lines),
unreadable AS (
    SELECT line_id FROM cells
    WHERE cell <> '' AND NOT CASE
        WHEN kind = 'text' THEN true
        WHEN kind = 'flag' THEN lower(cell) IN ('true', 'false')
        WHEN kind = 'date' THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND cell >= '0001'
                                AND try_cast(cell AS DATE) IS NOT NULL
        WHEN NOT regexp_full_match(cell, if(kind IN ('int', 'long'), '-?\d+', '-?\d+(\.\d+)?')) THEN false
        WHEN kind = 'int' THEN try_cast(cell AS INT) IS NOT NULL
        WHEN kind = 'long' THEN try_cast(cell AS BIGINT) IS NOT NULL
        WHEN kind = 'price' THEN coalesce(abs(try_cast(cell AS DECIMAL(38, 2))) < 1e10, false)
        WHEN kind = 'amount' THEN coalesce(abs(try_cast(cell AS DECIMAL(38, 2))) < 1e12, false)
        WHEN kind = 'fraction' THEN coalesce(abs(try_cast(cell AS DECIMAL(38, 4))) < 10, false) END
)
SELECT line_id, feed, file_name, line_no, [nullif(field, '') FOR field IN fields] AS fields,
       coalesce(len(fields) = len(kinds), false) AND line_id NOT IN (FROM unreadable) AS is_good
FROM data_lines
