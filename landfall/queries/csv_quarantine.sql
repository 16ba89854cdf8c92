-- Every record with unsound quoting or the wrong number of fields.
WITH feeds(folder, width) AS (VALUES
    ('csv/sales.customers', 31),
    ('csv/sales.customercategories', 5),
    ('csv/sales.invoices', 25),
    ('csv/sales.invoicelines', 13),
    ('csv/warehouse.stockgroups', 3),
    ('csv/warehouse.stockitem', 25),
    ('csv/warehouse.stockitemstockgroups', 5)
),
records AS (
    SELECT *,
        regexp_replace(line_text, '\r$', '') AS record,
        CASE WHEN regexp_full_match(',' || record, '(,("([^"]|"")*"|[^,"]*))+')
            THEN len(regexp_extract_all(',' || record, ',("([^"]|"")*"|[^,"]*)'))::INT
        END AS field_count
    FROM landing_lines
    JOIN feeds ON regexp_extract(file_path, '^(.*)/year=\d+/month=\d+/[^/]*\.csv$', 1) = folder
    WHERE line_no > 1 AND record <> ''
)
SELECT file_path, line_no, line_text,
    CASE
        WHEN field_count IS NULL THEN 'bad_quoting'
        WHEN field_count < width THEN 'too_few_fields'
        ELSE 'too_many_fields'
    END AS reason,
    field_count
FROM records
WHERE field_count IS DISTINCT FROM width
