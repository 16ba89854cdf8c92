-- Each current invoice line, with the customer and date of its current invoice.
WITH lines AS (
    SELECT *,
        TRY_CAST(regexp_extract(InvoiceLineID, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS invoice_line_id
    FROM sales_invoice_line
    WHERE invoice_line_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY invoice_line_id ORDER BY
        TRY_CAST(regexp_extract(replace(LastEditedWhen, '0000-', '?'),
            '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1) AS TIMESTAMP)
            DESC NULLS LAST,
        landed_at DESC, InvoiceLineID DESC, InvoiceID DESC, StockItemID DESC, Description DESC,
        PackageTypeID DESC, Quantity DESC, UnitPrice DESC, TaxRate DESC, TaxAmount DESC,
        LineProfit DESC, ExtendedPrice DESC, LastEditedBy DESC, LastEditedWhen DESC)
),
invoices AS (
    SELECT *, TRY_CAST(regexp_extract(InvoiceID, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS id
    FROM sales_invoice
    WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY
        TRY_CAST(regexp_extract(replace(LastEditedWhen, '0000-', '?'),
            '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1) AS TIMESTAMP)
            DESC NULLS LAST,
        landed_at DESC, InvoiceID DESC, CustomerID DESC, BillToCustomerID DESC, OrderID DESC,
        DeliveryMethodID DESC, ContactPersonID DESC, AccountsPersonID DESC,
        SalespersonPersonID DESC, PackedByPersonID DESC, InvoiceDate DESC,
        CustomerPurchaseOrderNumber DESC, IsCreditNote DESC, CreditNoteReason DESC,
        Comments DESC, DeliveryInstructions DESC, InternalComments DESC, TotalDryItems DESC,
        TotalChillerItems DESC, DeliveryRun DESC, RunPosition DESC, ReturnedDeliveryData DESC,
        ConfirmedDeliveryTime DESC, ConfirmedReceivedBy DESC, LastEditedBy DESC,
        LastEditedWhen DESC)
)
SELECT invoice_line_id,
    TRY_CAST(regexp_extract(lines.InvoiceID, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS invoice_id,
    TRY_CAST(regexp_extract(StockItemID, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS stock_item_id,
    TRY_CAST(replace(regexp_extract(ExtendedPrice,
        '^ *(-?\d{1,15}([.,]\d{1,3})?) *$', 1), ',', '.') AS DECIMAL(18, 3)) AS extended_price,
    TRY_CAST(replace(regexp_extract(LineProfit,
        '^ *(-?\d{1,15}([.,]\d{1,3})?) *$', 1), ',', '.') AS DECIMAL(18, 3)) AS line_profit,
    TRY_CAST(regexp_extract(CustomerID, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS customer_id,
    TRY_CAST(regexp_extract(replace(InvoiceDate, '0000-', '?'),
        '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS invoice_date
FROM lines
LEFT JOIN invoices
    ON id = TRY_CAST(regexp_extract(lines.InvoiceID, '^ *(\d{1,18}) *$', 1) AS BIGINT)
