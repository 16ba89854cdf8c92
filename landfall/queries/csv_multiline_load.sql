-- The good invoice records, each running to the first line end at which its quotes are even.
WITH lines AS (
    SELECT *, regexp_replace(line_text, '\r$', '') AS record
    FROM landing_lines
    WHERE regexp_full_match(file_path,
        'csv/sales\.invoices/year=(2013|2016)/month=\d+/[^/]*\.csv')
),
counted AS (
    SELECT *,
        len(regexp_extract_all(record, '"')) AS quotes,
        (sum(quotes) OVER (PARTITION BY file_path ORDER BY line_no) - quotes) % 2 = 0 AS starts
    FROM lines
    WHERE line_no > 1
),
numbered AS (
    SELECT *,
        max(line_no) FILTER (starts) OVER (PARTITION BY file_path ORDER BY line_no) AS first_line
    FROM counted
),
joined AS (
    SELECT file_path, first_line, string_agg(record, chr(10) ORDER BY line_no) AS record
    FROM numbered
    GROUP BY ALL
),
records AS (
    SELECT *,
        list_transform(regexp_extract_all(',' || record, ',("([^"]|"")*"|[^,"]*)', 1),
            lambda x: if(x LIKE '"%', replace(x[2:-2], '""', '"'), nullif(x, ''))) AS v
    FROM joined
    WHERE regexp_full_match(',' || record, '(,("([^"]|"")*"|[^,"]*))+')
)
SELECT file_path, first_line AS line_no,
    v[1] AS InvoiceID, v[2] AS CustomerID, v[3] AS BillToCustomerID, v[4] AS OrderID,
    v[5] AS DeliveryMethodID, v[6] AS ContactPersonID, v[7] AS AccountsPersonID,
    v[8] AS SalespersonPersonID, v[9] AS PackedByPersonID, v[10] AS InvoiceDate,
    v[11] AS CustomerPurchaseOrderNumber, v[12] AS IsCreditNote, v[13] AS CreditNoteReason,
    v[14] AS Comments, v[15] AS DeliveryInstructions, v[16] AS InternalComments,
    v[17] AS TotalDryItems, v[18] AS TotalChillerItems, v[19] AS DeliveryRun,
    v[20] AS RunPosition, v[21] AS ReturnedDeliveryData, v[22] AS ConfirmedDeliveryTime,
    v[23] AS ConfirmedReceivedBy, v[24] AS LastEditedBy, v[25] AS LastEditedWhen,
    regexp_extract(file_path, '/year=(\d+)/', 1) AS year,
    regexp_extract(file_path, '/month=(\d+)/', 1) AS month
FROM records
WHERE len(v) = 25
