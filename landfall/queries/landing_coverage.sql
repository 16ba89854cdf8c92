-- What has landed per feed and calendar month, empty months included.
WITH feeds(feed, years) AS (VALUES
    ('sales_customer', ['2013']),
    ('sales_customer_category', ['2013']),
    ('sales_invoice', ['2013', '2016']),
    ('sales_invoice_line', ['2013', '2016']),
    ('warehouse_stock_group', ['2013']),
    ('warehouse_stock_item', ['2013']),
    ('warehouse_stock_item_stock_group', ['2013'])
),
landed AS (
    SELECT 'sales_customer' AS feed, year, month, file_id, landed_at
    FROM sales_customer
    UNION ALL
    SELECT 'sales_customer_category' AS feed, year, month, file_id, landed_at
    FROM sales_customer_category
    UNION ALL
    SELECT 'sales_invoice' AS feed, year, month, file_id, landed_at
    FROM sales_invoice
    UNION ALL
    SELECT 'sales_invoice_line' AS feed, year, month, file_id, landed_at
    FROM sales_invoice_line
    UNION ALL
    SELECT 'warehouse_stock_group' AS feed, year, month, file_id, landed_at
    FROM warehouse_stock_group
    UNION ALL
    SELECT 'warehouse_stock_item' AS feed, year, month, file_id, landed_at
    FROM warehouse_stock_item
    UNION ALL
    SELECT 'warehouse_stock_item_stock_group' AS feed, year, month, file_id, landed_at
    FROM warehouse_stock_item_stock_group
),
dated AS (
    SELECT *, TRY_CAST(year || '-' || month || '-01' AS TIMESTAMP) AS first_day
    FROM landed
    WHERE regexp_full_match(year || '-' || month, '\d{4}-\d\d?') AND first_day IS NOT NULL
),
calendar AS (
    SELECT *,
        unnest((SELECT generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)
            FROM dated))
            AS first_day
    FROM feeds
)
SELECT feed, strftime(first_day, '%Y-%m') AS folder_month,
    count(file_id) AS row_count,
    count(DISTINCT file_id) AS file_count,
    max(landed_at) AS last_landed_at,
    CASE
        WHEN row_count = 0 THEN 'empty'
        WHEN bool_or(list_contains(years, year)) THEN 'loaded'
        ELSE 'not_loaded'
    END AS status
FROM calendar LEFT JOIN dated USING (feed, first_day)
GROUP BY feed, first_day
