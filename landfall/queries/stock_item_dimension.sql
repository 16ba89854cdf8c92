-- The current row of each item, with the current names of its groups.
WITH items AS (
    SELECT *,
        TRY_CAST(regexp_extract(StockItemID, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS stock_item_id
    FROM warehouse_stock_item
    WHERE stock_item_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY stock_item_id ORDER BY
        TRY_CAST(regexp_extract(replace(ValidFrom, '0000-', '?'),
            '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1) AS TIMESTAMP)
            DESC NULLS LAST,
        landed_at DESC, StockItemID DESC, StockItemName DESC, SupplierID DESC, ColorID DESC,
        UnitPackageID DESC, OuterPackageID DESC, Brand DESC, Size DESC, LeadTimeDays DESC,
        QuantityPerOuter DESC, IsChillerStock DESC, Barcode DESC, TaxRate DESC, UnitPrice DESC,
        RecommendedRetailPrice DESC, TypicalWeightPerUnit DESC, MarketingComments DESC,
        InternalComments DESC, Photo DESC, CustomFields DESC, Tags DESC, SearchDetails DESC,
        LastEditedBy DESC, ValidFrom DESC, ValidTo DESC)
),
links AS (
    SELECT DISTINCT
        TRY_CAST(regexp_extract(StockItemID, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS stock_item_id,
        TRY_CAST(regexp_extract(StockGroupID, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS group_id
    FROM warehouse_stock_item_stock_group
    WHERE group_id IS NOT NULL
),
stock_groups AS (
    SELECT StockGroupName AS name,
        TRY_CAST(regexp_extract(StockGroupID, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS group_id
    FROM warehouse_stock_group
    QUALIFY 1 = row_number() OVER (PARTITION BY group_id ORDER BY landed_at DESC, name DESC)
)
SELECT stock_item_id, StockItemName AS item_name, Brand AS brand,
    list_sort(list_distinct(list(name))) AS group_names
FROM items LEFT JOIN links USING (stock_item_id) LEFT JOIN stock_groups USING (group_id)
GROUP BY ALL
