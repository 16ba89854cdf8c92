-- New customers and changed fields, between the start of 2014 and now.
WITH old_state AS (
    SELECT *, TRY_CAST(regexp_extract(CustomerID, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS customer_id
    FROM sales_customer
    WHERE customer_id IS NOT NULL AND landed_at < TIMESTAMP '2014-01-01'
    QUALIFY 1 = row_number() OVER (PARTITION BY customer_id ORDER BY
        TRY_CAST(regexp_extract(replace(ValidFrom, '0000-', '?'),
            '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1) AS TIMESTAMP)
            DESC NULLS LAST,
        landed_at DESC, CustomerID DESC, CustomerName DESC, BillToCustomerID DESC,
        CustomerCategoryID DESC, BuyingGroupID DESC, PrimaryContactPersonID DESC,
        AlternateContactPersonID DESC, DeliveryMethodID DESC, DeliveryCityID DESC,
        PostalCityID DESC, CreditLimit DESC, AccountOpenedDate DESC,
        StandardDiscountPercentage DESC, IsStatementSent DESC, IsOnCreditHold DESC,
        PaymentDays DESC, PhoneNumber DESC, FaxNumber DESC, DeliveryRun DESC, RunPosition DESC,
        WebsiteURL DESC, DeliveryAddressLine1 DESC, DeliveryAddressLine2 DESC,
        DeliveryPostalCode DESC, DeliveryLocation DESC, PostalAddressLine1 DESC,
        PostalAddressLine2 DESC, PostalPostalCode DESC, LastEditedBy DESC, ValidFrom DESC,
        ValidTo DESC)
),
new_state AS (
    SELECT *, TRY_CAST(regexp_extract(CustomerID, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS customer_id
    FROM sales_customer
    WHERE customer_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY customer_id ORDER BY
        TRY_CAST(regexp_extract(replace(ValidFrom, '0000-', '?'),
            '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1) AS TIMESTAMP)
            DESC NULLS LAST,
        landed_at DESC, CustomerID DESC, CustomerName DESC, BillToCustomerID DESC,
        CustomerCategoryID DESC, BuyingGroupID DESC, PrimaryContactPersonID DESC,
        AlternateContactPersonID DESC, DeliveryMethodID DESC, DeliveryCityID DESC,
        PostalCityID DESC, CreditLimit DESC, AccountOpenedDate DESC,
        StandardDiscountPercentage DESC, IsStatementSent DESC, IsOnCreditHold DESC,
        PaymentDays DESC, PhoneNumber DESC, FaxNumber DESC, DeliveryRun DESC, RunPosition DESC,
        WebsiteURL DESC, DeliveryAddressLine1 DESC, DeliveryAddressLine2 DESC,
        DeliveryPostalCode DESC, DeliveryLocation DESC, PostalAddressLine1 DESC,
        PostalAddressLine2 DESC, PostalPostalCode DESC, LastEditedBy DESC, ValidFrom DESC,
        ValidTo DESC)
),
old_values AS (
    FROM old_state UNPIVOT INCLUDE NULLS (old_value FOR field IN (COLUMNS(* EXCLUDE (
        customer_id, CustomerID, LastEditedBy, ValidFrom, ValidTo, year, month, file_id, landed_at
    ))))
),
new_values AS (
    FROM new_state UNPIVOT INCLUDE NULLS (new_value FOR field IN (COLUMNS(* EXCLUDE (
        customer_id, CustomerID, LastEditedBy, ValidFrom, ValidTo, year, month, file_id, landed_at
    ))))
)
SELECT customer_id, field, old_value, new_value
FROM old_values JOIN new_values USING (customer_id, field)
WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT customer_id, '*', NULL, NULL
FROM new_state ANTI JOIN old_state USING (customer_id)
