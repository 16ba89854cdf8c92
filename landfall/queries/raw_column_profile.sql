-- Missing values, distinct values, length and range of every field.
WITH declared AS (
    SELECT table_name AS feed, column_name AS field, ordinal_position
    FROM information_schema.columns
    WHERE regexp_matches(table_name, '^(sales|warehouse)_')
        AND column_name NOT IN ('year', 'month', 'file_id', 'landed_at')
),
cells AS (
    SELECT 'sales_customer' AS feed, field, value
    FROM sales_customer UNPIVOT INCLUDE NULLS
        (value FOR field IN (COLUMNS(* EXCLUDE (year, month, file_id, landed_at))))
    UNION ALL
    SELECT 'sales_customer_category' AS feed, field, value
    FROM sales_customer_category UNPIVOT INCLUDE NULLS
        (value FOR field IN (COLUMNS(* EXCLUDE (year, month, file_id, landed_at))))
    UNION ALL
    SELECT 'sales_invoice' AS feed, field, value
    FROM sales_invoice UNPIVOT INCLUDE NULLS
        (value FOR field IN (COLUMNS(* EXCLUDE (year, month, file_id, landed_at))))
    UNION ALL
    SELECT 'sales_invoice_line' AS feed, field, value
    FROM sales_invoice_line UNPIVOT INCLUDE NULLS
        (value FOR field IN (COLUMNS(* EXCLUDE (year, month, file_id, landed_at))))
    UNION ALL
    SELECT 'warehouse_stock_group' AS feed, field, value
    FROM warehouse_stock_group UNPIVOT INCLUDE NULLS
        (value FOR field IN (COLUMNS(* EXCLUDE (year, month, file_id, landed_at))))
    UNION ALL
    SELECT 'warehouse_stock_item' AS feed, field, value
    FROM warehouse_stock_item UNPIVOT INCLUDE NULLS
        (value FOR field IN (COLUMNS(* EXCLUDE (year, month, file_id, landed_at))))
    UNION ALL
    SELECT 'warehouse_stock_item_stock_group' AS feed, field, value
    FROM warehouse_stock_item_stock_group UNPIVOT INCLUDE NULLS
        (value FOR field IN (COLUMNS(* EXCLUDE (year, month, file_id, landed_at))))
)
SELECT feed, field,
    count(cells.field) AS row_count,
    count(cells.field) - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
    count(*) FILTER (value = 'NULL') AS null_text_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INT AS max_length,
    min(value) AS min_value,
    max(value) AS max_value
FROM declared LEFT JOIN cells USING (feed, field)
GROUP BY feed, field
