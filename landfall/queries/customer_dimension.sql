-- The current row of each customer, with the current name of its category.
WITH customers AS (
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
categories AS (
    SELECT *, TRY_CAST(regexp_extract(CustomerCategoryID, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS id
    FROM sales_customer_category
    WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY
        TRY_CAST(regexp_extract(replace(ValidFrom, '0000-', '?'),
            '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1) AS TIMESTAMP)
            DESC NULLS LAST,
        landed_at DESC, CustomerCategoryID DESC, CustomerCategoryName DESC, LastEditedBy DESC,
        ValidFrom DESC, ValidTo DESC)
)
SELECT customer_id, CustomerName AS customer_name,
    TRY_CAST(regexp_extract(BillToCustomerID, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS bill_to_id,
    TRY_CAST(regexp_extract(c.CustomerCategoryID, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS category_id,
    CustomerCategoryName AS category_name
FROM customers c
LEFT JOIN categories
    ON id = TRY_CAST(regexp_extract(c.CustomerCategoryID, '^ *(\d{1,18}) *$', 1) AS BIGINT)
