-- Replaced versions that do not end where the next one begins.
WITH landed(feed, id, ValidFrom, ValidTo, landed_at) AS (
    SELECT 'sales_customer', CustomerID, ValidFrom, ValidTo, landed_at
    FROM sales_customer
    UNION ALL
    SELECT 'sales_customer_category', CustomerCategoryID, ValidFrom, ValidTo, landed_at
    FROM sales_customer_category
    UNION ALL
    SELECT 'warehouse_stock_item', StockItemID, ValidFrom, ValidTo, landed_at
    FROM warehouse_stock_item
),
versions AS (
    SELECT feed, TRY_CAST(regexp_extract(id, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS key_id,
        TRY_CAST(regexp_extract(replace(ValidFrom, '0000-', '?'),
            '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1) AS TIMESTAMP)
            AS valid_from,
        TRY_CAST(regexp_extract(replace(ValidTo, '0000-', '?'),
            '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1) AS TIMESTAMP)
            AS stated_end
    FROM landed
    WHERE key_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY feed, key_id, valid_from
        ORDER BY landed_at DESC, stated_end DESC NULLS LAST)
)
SELECT *, lead(valid_from) OVER (PARTITION BY feed, key_id ORDER BY valid_from) AS next_start,
    CASE
        WHEN stated_end IS NULL THEN 'unreadable_end'
        WHEN stated_end < next_start THEN 'gap'
        WHEN stated_end = TIMESTAMP '9999-12-31 23:59:59' THEN 'never_closed'
        ELSE 'overlap'
    END AS problem
FROM versions
QUALIFY next_start IS NOT NULL AND stated_end IS DISTINCT FROM next_start
