-- The origin and tags in the JSON of each item's current row.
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
documents AS (
    SELECT stock_item_id, TRY_CAST(CustomFields AS JSON) AS custom, TRY_CAST(Tags AS JSON) AS own,
        if(json_type(own) = 'ARRAY', own, custom -> '$.Tags') AS listed
    FROM items
)
SELECT stock_item_id,
    if(json_type(custom, '$.Origin') = 'VARCHAR', custom ->> '$.Origin', NULL) AS origin,
    if(json_type(listed) = 'ARRAY', list_sort(list_distinct(list_transform(
        json_extract(listed, '$[*]'), lambda tag: if(json_type(tag) = 'VARCHAR', tag ->> '$', NULL)
    ))), NULL) AS tags
FROM documents
