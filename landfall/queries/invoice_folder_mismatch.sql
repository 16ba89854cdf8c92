-- Invoices whose date is unreadable or in another month than their folder.
WITH dated AS (
    SELECT *, TRY_CAST(regexp_extract(replace(InvoiceDate, '0000-', '?'),
        '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS day
    FROM sales_invoice
)
SELECT year, month, coalesce(left(day::VARCHAR, 7), 'unreadable') AS invoice_month,
    count(*) AS row_count, count(DISTINCT file_id) AS file_count
FROM dated
WHERE day IS NULL OR year(day) <> year::BIGINT OR month(day) <> month::BIGINT
GROUP BY ALL
