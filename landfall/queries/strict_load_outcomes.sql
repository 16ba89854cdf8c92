-- The outcome of each feed's strict load.
WITH feeds(feed, folder, years, width) AS (VALUES
    ('sales_customer', 'csv/sales.customers/', '2013', 31),
    ('sales_customer_category', 'csv/sales.customercategories/', '2013', 5),
    ('sales_invoice', 'csv/sales.invoices/', '2013|2016', 25),
    ('sales_invoice_line', 'csv/sales.invoicelines/', '2013|2016', 13),
    ('warehouse_stock_group', 'csv/warehouse.stockgroups/', '2013', 3),
    ('warehouse_stock_item', 'csv/warehouse.stockitem/', '2013', 25),
    ('warehouse_stock_item_stock_group', 'csv/warehouse.stockitemstockgroups/', '2013', 5)
),
taken AS (
    SELECT feed, file_path,
        len(string_split(file_path, '/')) = 5 AS in_month_folder,
        regexp_replace(line_text, '\r$', '') AS record,
        line_no > 1 AND record <> '' AS is_record,
        regexp_full_match(',' || record, '(,("([^"]|"")*"|[^,"]*))+')
            AND len(regexp_extract_all(',' || record, ',("([^"]|"")*"|[^,"]*)')) = width AS is_good
    FROM landing_lines JOIN feeds ON starts_with(file_path, folder)
    WHERE regexp_matches(file_path[len(folder) + 1:], '^year=(' || years || ')/month=')
        AND left(string_split(file_path, '/')[-1], 1) NOT IN ('_', '.')
)
SELECT feed, count(DISTINCT file_path) AS file_count,
    CASE
        WHEN file_count = 0 THEN 'no_files'
        WHEN NOT bool_and(in_month_folder) THEN 'bad_path'
        WHEN bool_or(is_record AND NOT is_good) THEN 'bad_record'
        ELSE 'loaded'
    END AS status,
    CASE WHEN status = 'loaded' THEN 2 * count(*) FILTER (is_record) END AS raw_rows
FROM feeds LEFT JOIN taken USING (feed)
GROUP BY feed
