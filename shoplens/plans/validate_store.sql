-- Violations of every store rule, counted per table, rule and column.
SELECT table_name, rule, column_name, CAST(count(DISTINCT row_id) AS BIGINT) AS violations FROM (
    SELECT table_name, rule, column_name, row_id FROM ({{check_not_null}})
    UNION ALL SELECT table_name, rule, column_name, row_id FROM ({{check_unique}})
    UNION ALL SELECT table_name, rule, column_name, row_id FROM ({{check_references}})
    UNION ALL SELECT table_name, rule, column_name, row_id FROM ({{check_positive_quantity}})
    UNION ALL SELECT table_name, rule, column_name, row_id FROM ({{check_bounds}})
) GROUP BY ALL
