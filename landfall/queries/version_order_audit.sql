-- Ids whose latest delivery lacks their newest version.
WITH landed(feed, id, version_text, landed_at) AS (
    SELECT 'sales_customer', CustomerID, ValidFrom, landed_at
    FROM sales_customer
    UNION ALL
    SELECT 'sales_customer_category', CustomerCategoryID, ValidFrom, landed_at
    FROM sales_customer_category
    UNION ALL
    SELECT 'sales_invoice', InvoiceID, LastEditedWhen, landed_at
    FROM sales_invoice
    UNION ALL
    SELECT 'sales_invoice_line', InvoiceLineID, LastEditedWhen, landed_at
    FROM sales_invoice_line
    UNION ALL
    SELECT 'warehouse_stock_item', StockItemID, ValidFrom, landed_at
    FROM warehouse_stock_item
    UNION ALL
    SELECT 'warehouse_stock_item_stock_group', StockItemStockGroupID, LastEditedWhen, landed_at
    FROM warehouse_stock_item_stock_group
),
versions AS (
    SELECT feed, TRY_CAST(regexp_extract(id, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS key_id,
        TRY_CAST(regexp_extract(replace(version_text, '0000-', '?'),
            '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1) AS TIMESTAMP)
            AS version_time,
        landed_at
    FROM landed
    WHERE key_id IS NOT NULL AND version_time IS NOT NULL
)
SELECT feed, key_id, max(version_time) OVER (PARTITION BY feed, key_id) AS newest_version,
    version_time AS stale_version, landed_at AS stale_landed_at
FROM versions
QUALIFY stale_version < newest_version
    AND 1 = row_number() OVER (PARTITION BY feed, key_id ORDER BY landed_at DESC, version_time DESC)
