-- The invoice lines with types, and the fields of each row that are present but unreadable.
WITH lines AS (
    SELECT *, {
        InvoiceLineID: TRY_CAST(regexp_extract(InvoiceLineID, '^ *(\d{1,18}) *$', 1) AS BIGINT),
        InvoiceID: TRY_CAST(regexp_extract(InvoiceID, '^ *(\d{1,18}) *$', 1) AS BIGINT),
        StockItemID: TRY_CAST(regexp_extract(StockItemID, '^ *(\d{1,18}) *$', 1) AS BIGINT),
        PackageTypeID: TRY_CAST(regexp_extract(PackageTypeID, '^ *(\d{1,18}) *$', 1) AS BIGINT),
        Quantity: TRY_CAST(regexp_extract(Quantity, '^ *(-?\d{1,18}) *$', 1) AS BIGINT),
        UnitPrice: TRY_CAST(replace(regexp_extract(UnitPrice,
            '^ *(-?\d{1,15}([.,]\d{1,3})?) *$', 1), ',', '.') AS DECIMAL(18, 3)),
        TaxRate: TRY_CAST(replace(regexp_extract(TaxRate,
            '^ *(-?\d{1,15}([.,]\d{1,3})?) *$', 1), ',', '.') AS DECIMAL(18, 3)),
        TaxAmount: TRY_CAST(replace(regexp_extract(TaxAmount,
            '^ *(-?\d{1,15}([.,]\d{1,3})?) *$', 1), ',', '.') AS DECIMAL(18, 3)),
        LineProfit: TRY_CAST(replace(regexp_extract(LineProfit,
            '^ *(-?\d{1,15}([.,]\d{1,3})?) *$', 1), ',', '.') AS DECIMAL(18, 3)),
        ExtendedPrice: TRY_CAST(replace(regexp_extract(ExtendedPrice,
            '^ *(-?\d{1,15}([.,]\d{1,3})?) *$', 1), ',', '.') AS DECIMAL(18, 3)),
        LastEditedBy: TRY_CAST(regexp_extract(LastEditedBy, '^ *(\d{1,18}) *$', 1) AS BIGINT),
        LastEditedWhen: TRY_CAST(regexp_extract(replace(LastEditedWhen, '0000-', '?'),
            '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1) AS TIMESTAMP)
    } AS typed
    FROM sales_invoice_line
)
SELECT
    typed.InvoiceLineID, typed.InvoiceID, typed.StockItemID, Description, typed.PackageTypeID,
    typed.Quantity, typed.UnitPrice, typed.TaxRate, typed.TaxAmount, typed.LineProfit,
    typed.ExtendedPrice, typed.LastEditedBy, typed.LastEditedWhen, year, month,
    list_filter([
        if(typed.InvoiceLineID IS NULL AND trim(InvoiceLineID, ' ') NOT IN ('', 'NULL'),
            'InvoiceLineID', ''),
        if(typed.InvoiceID IS NULL AND trim(InvoiceID, ' ') NOT IN ('', 'NULL'),
            'InvoiceID', ''),
        if(typed.StockItemID IS NULL AND trim(StockItemID, ' ') NOT IN ('', 'NULL'),
            'StockItemID', ''),
        if(typed.PackageTypeID IS NULL AND trim(PackageTypeID, ' ') NOT IN ('', 'NULL'),
            'PackageTypeID', ''),
        if(typed.Quantity IS NULL AND trim(Quantity, ' ') NOT IN ('', 'NULL'),
            'Quantity', ''),
        if(typed.UnitPrice IS NULL AND trim(UnitPrice, ' ') NOT IN ('', 'NULL'),
            'UnitPrice', ''),
        if(typed.TaxRate IS NULL AND trim(TaxRate, ' ') NOT IN ('', 'NULL'),
            'TaxRate', ''),
        if(typed.TaxAmount IS NULL AND trim(TaxAmount, ' ') NOT IN ('', 'NULL'),
            'TaxAmount', ''),
        if(typed.LineProfit IS NULL AND trim(LineProfit, ' ') NOT IN ('', 'NULL'),
            'LineProfit', ''),
        if(typed.ExtendedPrice IS NULL AND trim(ExtendedPrice, ' ') NOT IN ('', 'NULL'),
            'ExtendedPrice', ''),
        if(typed.LastEditedBy IS NULL AND trim(LastEditedBy, ' ') NOT IN ('', 'NULL'),
            'LastEditedBy', ''),
        if(typed.LastEditedWhen IS NULL AND trim(LastEditedWhen, ' ') NOT IN ('', 'NULL'),
            'LastEditedWhen', '')
    ], lambda field: field <> '') AS bad_fields
FROM lines
