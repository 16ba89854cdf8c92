-- Current lines and their revenue per folder month and stock group.
WITH lines AS (
    SELECT *, TRY_CAST(regexp_extract(InvoiceLineID, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS line_id
    FROM sales_invoice_line
    WHERE line_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY line_id ORDER BY
        TRY_CAST(regexp_extract(replace(LastEditedWhen, '0000-', '?'),
            '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1) AS TIMESTAMP)
            DESC NULLS LAST,
        landed_at DESC, InvoiceLineID DESC, InvoiceID DESC, StockItemID DESC, Description DESC,
        PackageTypeID DESC, Quantity DESC, UnitPrice DESC, TaxRate DESC, TaxAmount DESC,
        LineProfit DESC, ExtendedPrice DESC, LastEditedBy DESC, LastEditedWhen DESC, year DESC,
        month DESC, file_id DESC)
),
links AS (
    SELECT DISTINCT
        TRY_CAST(regexp_extract(StockItemID, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS stock_item_id,
        TRY_CAST(regexp_extract(StockGroupID, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS group_id
    FROM warehouse_stock_item_stock_group
    WHERE group_id IS NOT NULL
)
SELECT year || '-' || if(length(month) = 1, '0', '') || month AS folder_month,
    coalesce(group_id, -1) AS stock_group_id,
    count(*) AS line_count,
    coalesce(sum(TRY_CAST(replace(regexp_extract(ExtendedPrice,
        '^ *(-?\d{1,15}([.,]\d{1,3})?) *$', 1), ',', '.') AS DECIMAL(18, 3))), 0)::DECIMAL(28, 3)
        AS revenue
FROM lines
LEFT JOIN links
    ON stock_item_id = TRY_CAST(regexp_extract(StockItemID, '^ *(\d{1,18}) *$', 1) AS BIGINT)
GROUP BY ALL
