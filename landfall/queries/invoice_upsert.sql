-- The current row of each invoice.
WITH invoices AS (
    SELECT *, TRY_CAST(regexp_extract(InvoiceID, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS invoice_id
    FROM sales_invoice
    WHERE invoice_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY invoice_id ORDER BY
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
SELECT invoice_id, * EXCLUDE (invoice_id, year, month, file_id)
FROM invoices
