-- Every customer record twice, or nothing if one of them is bad.
WITH lines AS (
    SELECT *, regexp_replace(line_text, '\r$', '') AS record
    FROM landing_lines
    WHERE regexp_full_match(file_path,
        'csv/sales\.customers/year=(2013)/month=\d+/[^/]*\.csv')
),
records AS (
    SELECT *,
        list_transform(regexp_extract_all(',' || record, ',("([^"]|"")*"|[^,"]*)', 1),
            lambda x: if(x LIKE '"%', replace(x[2:-2], '""', '"'), nullif(x, ''))) AS v,
        len(v) = 31 AND regexp_full_match(',' || record, '(,("([^"]|"")*"|[^,"]*))+') AS is_good
    FROM lines
    WHERE line_no > 1 AND record <> ''
)
SELECT
    v[1] AS CustomerID, v[2] AS CustomerName, v[3] AS BillToCustomerID,
    v[4] AS CustomerCategoryID, v[5] AS BuyingGroupID, v[6] AS PrimaryContactPersonID,
    v[7] AS AlternateContactPersonID, v[8] AS DeliveryMethodID, v[9] AS DeliveryCityID,
    v[10] AS PostalCityID, v[11] AS CreditLimit, v[12] AS AccountOpenedDate,
    v[13] AS StandardDiscountPercentage, v[14] AS IsStatementSent, v[15] AS IsOnCreditHold,
    v[16] AS PaymentDays, v[17] AS PhoneNumber, v[18] AS FaxNumber, v[19] AS DeliveryRun,
    v[20] AS RunPosition, v[21] AS WebsiteURL, v[22] AS DeliveryAddressLine1,
    v[23] AS DeliveryAddressLine2, v[24] AS DeliveryPostalCode, v[25] AS DeliveryLocation,
    v[26] AS PostalAddressLine1, v[27] AS PostalAddressLine2, v[28] AS PostalPostalCode,
    v[29] AS LastEditedBy, v[30] AS ValidFrom, v[31] AS ValidTo,
    regexp_extract(file_path, '/year=(\d+)/', 1) AS year,
    regexp_extract(file_path, '/month=(\d+)/', 1) AS month
FROM (FROM records UNION ALL FROM records)
WHERE (SELECT bool_and(is_good) FROM records)
