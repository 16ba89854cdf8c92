-- One row per element of each invoice's Events array.
WITH documents AS (
    SELECT InvoiceID, file_id,
        json_extract(if(json_valid(ReturnedDeliveryData), ReturnedDeliveryData, NULL),
            '$.Events[*]')
            AS events
    FROM sales_invoice
),
elements AS (
    SELECT *, unnest(events) AS event, generate_subscripts(events, 1)::INT AS event_no
    FROM documents
)
SELECT InvoiceID, file_id, event_no,
    if(json_type(event, '$.Status') = 'VARCHAR', event ->> '$.Status', NULL) AS status,
    if(json_type(event, '$.Driver') = 'VARCHAR', event ->> '$.Driver', NULL) AS driver,
    TRY_CAST(regexp_extract(replace(event ->> '$.Time', '0000-', '?'),
        '^(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)$', 1) AS TIMESTAMP) AS event_time
FROM elements
