-- Invoices whose number of different lines is not the stated one.
WITH headers AS (
    SELECT TRY_CAST(regexp_extract(InvoiceID, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS invoice_id,
        max(TRY_CAST(regexp_extract(TotalDryItems, '^ *(\d{1,18}) *$', 1) AS BIGINT)
            + TRY_CAST(regexp_extract(TotalChillerItems, '^ *(\d{1,18}) *$', 1) AS BIGINT))
            AS stated
    FROM sales_invoice
    WHERE invoice_id IS NOT NULL
    GROUP BY ALL
),
details AS (
    SELECT TRY_CAST(regexp_extract(InvoiceID, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS invoice_id,
        count(DISTINCT TRY_CAST(regexp_extract(InvoiceLineID, '^ *(\d{1,18}) *$', 1) AS BIGINT))
            AS n
    FROM sales_invoice_line
    WHERE invoice_id IS NOT NULL
    GROUP BY ALL
)
SELECT invoice_id, stated AS expected_lines, coalesce(n, 0) AS found_lines,
    CASE
        WHEN headers.invoice_id IS NULL THEN 'no_invoice'
        WHEN stated IS NULL THEN 'unknown_total'
        WHEN found_lines < stated THEN 'missing_lines'
        ELSE 'extra_lines'
    END AS status
FROM headers FULL JOIN details USING (invoice_id)
WHERE stated IS DISTINCT FROM found_lines
