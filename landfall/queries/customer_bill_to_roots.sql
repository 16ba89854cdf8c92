-- Where each customer's bill-to chain ends, walked one link at a time.
WITH RECURSIVE customers AS (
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
links AS (
    SELECT customer_id AS id,
        nullif(TRY_CAST(regexp_extract(BillToCustomerID, '^ *(\d{1,18}) *$', 1) AS BIGINT),
            customer_id) AS payer
    FROM customers
),
walks(customer_id, reached, earlier) AS (
    SELECT id, id, []::BIGINT[] FROM links
    UNION ALL
    SELECT customer_id, payer, list_append(earlier, reached)
    FROM walks JOIN links ON id = reached
    WHERE payer IS NOT NULL AND NOT list_contains(earlier, reached)
)
SELECT customer_id,
    CASE WHEN id IS NULL THEN 'dead_end' WHEN payer IS NULL THEN 'resolved' ELSE 'loop' END
        AS status,
    if(status = 'resolved', reached, NULL) AS root_id,
    if(status = 'resolved', len(earlier), NULL)::INT AS hops
FROM walks LEFT JOIN links ON id = reached
QUALIFY len(earlier) = max(len(earlier)) OVER (PARTITION BY customer_id)
