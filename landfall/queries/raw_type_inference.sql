-- How many values of every field fit each type, and the first type that 95% of them fit.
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
    count(*) FILTER (trim(value, ' ') NOT IN ('', 'NULL')) AS present_count,
    count(*) FILTER (regexp_full_match(value, ' *-?\d{1,18} *')) AS integer_count,
    count(*) FILTER (regexp_full_match(value, ' *-?\d{1,18}(\.\d{1,18})? *')) AS decimal_count,
    count(TRY_CAST(regexp_extract(replace(value, '0000-', '?'),
        '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)) AS date_count,
    count(TRY_CAST(regexp_extract(replace(value, '0000-', '?'),
        '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1) AS TIMESTAMP)) AS time_count,
    CASE
        WHEN present_count = 0 THEN 'text'
        WHEN integer_count >= 0.95 * present_count THEN 'integer'
        WHEN decimal_count >= 0.95 * present_count THEN 'decimal'
        WHEN date_count >= 0.95 * present_count THEN 'date'
        WHEN time_count >= 0.95 * present_count THEN 'time'
        ELSE 'text'
    END AS suggested_type
FROM declared LEFT JOIN cells USING (feed, field)
GROUP BY feed, field
