-- Files with the same rows as an earlier file of their feed.
WITH landed AS (
    SELECT 'sales_customer' AS feed, file_id, landed_at,
        list_value(*COLUMNS(* EXCLUDE (year, month, file_id, landed_at))) AS fields
    FROM sales_customer
    UNION ALL
    SELECT 'sales_customer_category' AS feed, file_id, landed_at,
        list_value(*COLUMNS(* EXCLUDE (year, month, file_id, landed_at))) AS fields
    FROM sales_customer_category
    UNION ALL
    SELECT 'sales_invoice' AS feed, file_id, landed_at,
        list_value(*COLUMNS(* EXCLUDE (year, month, file_id, landed_at))) AS fields
    FROM sales_invoice
    UNION ALL
    SELECT 'sales_invoice_line' AS feed, file_id, landed_at,
        list_value(*COLUMNS(* EXCLUDE (year, month, file_id, landed_at))) AS fields
    FROM sales_invoice_line
    UNION ALL
    SELECT 'warehouse_stock_group' AS feed, file_id, landed_at,
        list_value(*COLUMNS(* EXCLUDE (year, month, file_id, landed_at))) AS fields
    FROM warehouse_stock_group
    UNION ALL
    SELECT 'warehouse_stock_item' AS feed, file_id, landed_at,
        list_value(*COLUMNS(* EXCLUDE (year, month, file_id, landed_at))) AS fields
    FROM warehouse_stock_item
    UNION ALL
    SELECT 'warehouse_stock_item_stock_group' AS feed, file_id, landed_at,
        list_value(*COLUMNS(* EXCLUDE (year, month, file_id, landed_at))) AS fields
    FROM warehouse_stock_item_stock_group
),
files AS (
    SELECT feed, file_id, min(landed_at) AS landed_at, list_sort(list(fields)) AS content
    FROM landed
    GROUP BY ALL
)
SELECT feed, file_id,
    first(file_id) OVER (PARTITION BY feed, content ORDER BY landed_at, file_id)
        AS original_file_id,
    len(content) AS row_count
FROM files
QUALIFY file_id <> original_file_id
