-- The periods in which each customer's tracked fields stayed the same.
WITH versions AS (
    SELECT *, TRY_CAST(regexp_extract(CustomerID, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS customer_id,
        TRY_CAST(regexp_extract(replace(ValidFrom, '0000-', '?'),
            '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1) AS TIMESTAMP)
            AS valid_from,
        [CustomerName, BillToCustomerID, CustomerCategoryID, CreditLimit, IsOnCreditHold] AS tracked
    FROM sales_customer
    WHERE customer_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY customer_id, valid_from ORDER BY
        landed_at DESC, CustomerName DESC, BillToCustomerID DESC, CustomerCategoryID DESC,
        CreditLimit DESC, IsOnCreditHold DESC)
),
changes AS (
    FROM versions
    QUALIFY tracked
        IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, valid_from,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    CustomerName, BillToCustomerID, CustomerCategoryID, CreditLimit, IsOnCreditHold
FROM changes
