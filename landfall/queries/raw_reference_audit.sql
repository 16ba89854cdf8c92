-- Ids that loaded rows refer to and no loaded parent row has.
WITH wanted(feed, field, parent, text) AS (
    SELECT 'sales_invoice_line', 'InvoiceID', 'sales_invoice', InvoiceID
    FROM sales_invoice_line WHERE year IN ('2013', '2016')
    UNION ALL
    SELECT 'sales_invoice_line', 'StockItemID', 'warehouse_stock_item', StockItemID
    FROM sales_invoice_line WHERE year IN ('2013', '2016')
    UNION ALL
    SELECT 'sales_invoice', 'CustomerID', 'sales_customer', CustomerID
    FROM sales_invoice WHERE year IN ('2013', '2016')
    UNION ALL
    SELECT 'sales_invoice', 'BillToCustomerID', 'sales_customer', BillToCustomerID
    FROM sales_invoice WHERE year IN ('2013', '2016')
    UNION ALL
    SELECT 'sales_customer', 'CustomerCategoryID', 'sales_customer_category', CustomerCategoryID
    FROM sales_customer WHERE year IN ('2013')
    UNION ALL
    SELECT 'warehouse_stock_item_stock_group', 'StockItemID', 'warehouse_stock_item', StockItemID
    FROM warehouse_stock_item_stock_group WHERE year IN ('2013')
    UNION ALL
    SELECT 'warehouse_stock_item_stock_group', 'StockGroupID', 'warehouse_stock_group', StockGroupID
    FROM warehouse_stock_item_stock_group WHERE year IN ('2013')
),
offered(parent, text, is_loaded) AS (
    SELECT 'sales_invoice', InvoiceID, year IN ('2013', '2016')
    FROM sales_invoice
    UNION ALL
    SELECT 'warehouse_stock_item', StockItemID, year IN ('2013')
    FROM warehouse_stock_item
    UNION ALL
    SELECT 'sales_customer', CustomerID, year IN ('2013')
    FROM sales_customer
    UNION ALL
    SELECT 'sales_customer_category', CustomerCategoryID, year IN ('2013')
    FROM sales_customer_category
    UNION ALL
    SELECT 'warehouse_stock_group', StockGroupID, year IN ('2013')
    FROM warehouse_stock_group
),
children AS (
    SELECT *, TRY_CAST(regexp_extract(text, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS id FROM wanted
),
parents AS (
    SELECT *, TRY_CAST(regexp_extract(text, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS id FROM offered
)
SELECT feed, field, id AS missing_id, count(*) AS row_count,
    bool_or(EXISTS (FROM parents p WHERE p.parent = c.parent AND p.id = c.id)) AS in_other_year
FROM children c
WHERE id IS NOT NULL
    AND NOT EXISTS (FROM parents p WHERE p.parent = c.parent AND p.id = c.id AND is_loaded)
GROUP BY feed, field, id
