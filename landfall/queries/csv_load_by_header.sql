-- The good invoice line records of files whose header names each field once, bound by name.
WITH lines AS (
    SELECT *, regexp_replace(line_text, '\r$', '') AS record
    FROM landing_lines
    WHERE regexp_full_match(file_path,
        'csv/sales\.invoicelines/year=(2013|2016)/month=\d+/[^/]*\.csv')
),
headers AS (
    SELECT file_path,
        list_transform(string_split(regexp_replace(record, '^\x{FEFF}', ''), ','), lambda x:
            translate(trim(x, ' "'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        ) AS names,
        ['invoicelineid', 'invoiceid', 'stockitemid', 'description', 'packagetypeid',
         'quantity', 'unitprice', 'taxrate', 'taxamount', 'lineprofit', 'extendedprice',
         'lasteditedby', 'lasteditedwhen'] AS declared
    FROM lines
    WHERE line_no = 1
),
records AS (
    SELECT file_path, line_no,
        list_transform(regexp_extract_all(',' || record, ',("([^"]|"")*"|[^,"]*)', 1),
            lambda x: if(x LIKE '"%', replace(x[2:-2], '""', '"'), nullif(x, ''))) AS sent,
        list_transform(declared, lambda d: sent[list_position(names, d)]) AS v
    FROM lines JOIN headers USING (file_path)
    WHERE line_no > 1 AND regexp_full_match(',' || record, '(,("([^"]|"")*"|[^,"]*))+')
        AND len(regexp_extract_all(',' || record, ',("([^"]|"")*"|[^,"]*)')) = len(names)
        AND list_sort(list_filter(names, lambda n: n IN declared)) = list_sort(declared)
)
SELECT file_path, line_no,
    v[1] AS InvoiceLineID, v[2] AS InvoiceID, v[3] AS StockItemID, v[4] AS Description,
    v[5] AS PackageTypeID, v[6] AS Quantity, v[7] AS UnitPrice, v[8] AS TaxRate,
    v[9] AS TaxAmount, v[10] AS LineProfit, v[11] AS ExtendedPrice, v[12] AS LastEditedBy,
    v[13] AS LastEditedWhen,
    regexp_extract(file_path, '/year=(\d+)/', 1) AS year,
    regexp_extract(file_path, '/month=(\d+)/', 1) AS month
FROM records
