-- Ids with more than one row.
WITH versions AS (
    SELECT 'sales_customer' AS feed, file_id,
        list_value(*COLUMNS(* EXCLUDE (year, month, file_id, landed_at))) AS fields
    FROM sales_customer
    UNION ALL
    SELECT 'sales_customer_category' AS feed, file_id,
        list_value(*COLUMNS(* EXCLUDE (year, month, file_id, landed_at))) AS fields
    FROM sales_customer_category
    UNION ALL
    SELECT 'sales_invoice' AS feed, file_id,
        list_value(*COLUMNS(* EXCLUDE (year, month, file_id, landed_at))) AS fields
    FROM sales_invoice
    UNION ALL
    SELECT 'sales_invoice_line' AS feed, file_id,
        list_value(*COLUMNS(* EXCLUDE (year, month, file_id, landed_at))) AS fields
    FROM sales_invoice_line
    UNION ALL
    SELECT 'warehouse_stock_group' AS feed, file_id,
        list_value(*COLUMNS(* EXCLUDE (year, month, file_id, landed_at))) AS fields
    FROM warehouse_stock_group
    UNION ALL
    SELECT 'warehouse_stock_item' AS feed, file_id,
        list_value(*COLUMNS(* EXCLUDE (year, month, file_id, landed_at))) AS fields
    FROM warehouse_stock_item
    UNION ALL
    SELECT 'warehouse_stock_item_stock_group' AS feed, file_id,
        list_value(*COLUMNS(* EXCLUDE (year, month, file_id, landed_at))) AS fields
    FROM warehouse_stock_item_stock_group
)
SELECT feed, TRY_CAST(regexp_extract(fields[1], '^ *(\d{1,18}) *$', 1) AS BIGINT) AS key_id,
    count(*) AS row_count,
    count(DISTINCT fields) AS version_count,
    count(DISTINCT file_id) AS file_count
FROM versions
WHERE key_id IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
