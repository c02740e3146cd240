-- uses: broken_rules
SELECT table_name, column_name, rule_kind, count(*) AS violations FROM broken_rules GROUP BY ALL
