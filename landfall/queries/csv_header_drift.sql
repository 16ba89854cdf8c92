-- The positions at which a header differs from its feed's fields.
WITH feeds(feed, folder) AS (VALUES
    ('sales_customer', 'csv/sales.customers'),
    ('sales_customer_category', 'csv/sales.customercategories'),
    ('sales_invoice', 'csv/sales.invoices'),
    ('sales_invoice_line', 'csv/sales.invoicelines'),
    ('warehouse_stock_group', 'csv/warehouse.stockgroups'),
    ('warehouse_stock_item', 'csv/warehouse.stockitem'),
    ('warehouse_stock_item_stock_group', 'csv/warehouse.stockitemstockgroups')
),
declared AS (
    SELECT table_name AS feed, column_name AS field, ordinal_position
    FROM information_schema.columns
    WHERE regexp_matches(table_name, '^(sales|warehouse)_')
        AND column_name NOT IN ('year', 'month', 'file_id', 'landed_at')
),
layouts AS (
    SELECT folder, list(field ORDER BY ordinal_position) AS fields
    FROM feeds JOIN declared USING (feed)
    GROUP BY ALL
),
headers AS (
    SELECT file_path, fields,
        string_split(regexp_replace(line_text, '^\x{FEFF}|\r$', '', 'g'), ',') AS names,
        unnest(generate_series(1, greatest(len(fields), len(names))))::INT AS field_no
    FROM landing_lines
    JOIN layouts ON regexp_extract(file_path, '^(.*)/year=\d+/month=\d+/[^/]*\.csv$', 1) = folder
    WHERE line_no = 1
),
pairs AS (
    SELECT *, fields[field_no] AS expected, trim(names[field_no], ' "') AS found,
        translate(found, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM headers
)
SELECT file_path, field_no, expected, found,
    CASE
        WHEN found IS NULL THEN 'missing'
        WHEN expected IS NULL THEN 'extra'
        WHEN list_contains(list_transform(fields, lambda f: lower(f)), folded) THEN 'moved'
        ELSE 'unknown'
    END AS kind
FROM pairs
WHERE folded IS DISTINCT FROM lower(expected)
