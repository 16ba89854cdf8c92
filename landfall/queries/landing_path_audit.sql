-- Whether a load picks each file up.
WITH feeds(feed, folder, years) AS (VALUES
    ('sales_customer', 'csv/sales.customers/', ['2013']),
    ('sales_customer_category', 'csv/sales.customercategories/', ['2013']),
    ('sales_invoice', 'csv/sales.invoices/', ['2013', '2016']),
    ('sales_invoice_line', 'csv/sales.invoicelines/', ['2013', '2016']),
    ('warehouse_stock_group', 'csv/warehouse.stockgroups/', ['2013']),
    ('warehouse_stock_item', 'csv/warehouse.stockitem/', ['2013']),
    ('warehouse_stock_item_stock_group', 'csv/warehouse.stockitemstockgroups/', ['2013'])
),
files AS (
    SELECT file_path, count(*) AS line_count FROM landing_lines GROUP BY ALL
),
judged AS (
    SELECT *,
        regexp_extract(file_path[len(folder) + 1:], '^year=(\d+)/month=(\d+)/[^/]+$', ['y', 'm'])
            AS place,
        CASE
            WHEN feed IS NULL THEN 'unknown_folder'
            WHEN left(string_split(file_path, '/')[-1], 1) IN ('_', '.') THEN 'hidden'
            WHEN place['y'] = '' THEN 'bad_layout'
            WHEN NOT list_contains(years, place['y']) THEN 'year_not_loaded'
            ELSE 'selected'
        END AS verdict
    FROM files LEFT JOIN feeds ON starts_with(file_path, folder)
)
SELECT file_path, feed,
    CASE WHEN verdict IN ('year_not_loaded', 'selected') THEN place['y'] END AS year,
    CASE WHEN verdict IN ('year_not_loaded', 'selected') THEN place['m'] END AS month,
    line_count, verdict
FROM judged
