"""Feed configuration and the seven built-in sales and warehouse feeds."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql.types import StringType, StructField, StructType

PARTITION_COLUMNS = ("year", "month")


@dataclass(frozen=True)
class Feed:
    """A CSV source whose files land under ``<folder>/year=Y/month=M/``.

    Attributes:
        name: Base name of the feed's tables, ``ext_<name>`` and ``raw_<name>``.
        folder: The feed's directory, relative to the landing root.
        years: Year partitions read by the regular load.
        fields: Field names in file order. All fields are strings, and the first is the record ID.
        version_time: Optional timestamp field that orders versions of the same ID.
        multi_line: Allow line breaks inside quoted fields. Each file is then read by one task.
        by_month: Partition the raw table by month, so one month can be reloaded without rewriting
            the others. Small tables are better left unpartitioned.
    """

    name: str
    folder: str
    years: tuple[str, ...]
    fields: tuple[str, ...]
    version_time: str | None = None
    multi_line: bool = False
    by_month: bool = True

    def __post_init__(self) -> None:
        for value in (self.name, *self.years, *self.fields):
            if not re.fullmatch(r"\w+", value, re.ASCII):
                raise ValueError(
                    f"{self.name}: {value!r} may hold only letters, digits and '_'"
                )
        if not self.years or not self.fields:
            raise ValueError(
                f"{self.name}: a feed needs at least one year and one field"
            )
        if len({column.lower() for column in self.columns}) < len(self.columns):
            raise ValueError(
                f"{self.name}: fields must differ from each other, year and month"
            )
        if self.version_time not in (None, *self.fields):
            raise ValueError(
                f"{self.name}: {self.version_time!r} is not one of its fields"
            )

    @property
    def id_field(self) -> str:
        return self.fields[0]

    @property
    def columns(self) -> tuple[str, ...]:
        """Table columns: the feed's fields, followed by the year and month partition columns."""
        return (*self.fields, *PARTITION_COLUMNS)

    @property
    def schema(self) -> StructType:
        """All-string schema. Declaring ``month`` prevents Spark from inferring '06' as 6."""
        return StructType(
            [StructField(column, StringType()) for column in self.columns]
        )

    @property
    def external_name(self) -> str:
        return f"ext_{self.name}"

    @property
    def raw_name(self) -> str:
        return f"raw_{self.name}"

    def over(self, years: Iterable[str]) -> Feed:
        """Return a copy of this feed that reads the given years."""
        return replace(self, years=tuple(years))


def feeds_from_json(config_json: str) -> tuple[Feed, ...]:
    """Parse feeds from a JSON array of objects whose keys match the `Feed` attributes."""
    return tuple(
        Feed(
            name=entry["name"],
            folder=entry["folder"].strip("/"),
            years=tuple(str(year) for year in entry["years"]),
            fields=tuple(entry["fields"]),
            version_time=entry.get("version_time"),
            multi_line=entry.get("multi_line", False),
            by_month=entry.get("by_month", True),
        )
        for entry in json.loads(config_json)
    )


def _names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


# Built-in feeds: source landing directories, years to load and fields in file order.
CUSTOMER = Feed(
    name="sales_customer",
    folder="csv/sales.customers",
    years=("2013",),
    fields=_names("""
        CustomerID CustomerName BillToCustomerID CustomerCategoryID BuyingGroupID
        PrimaryContactPersonID AlternateContactPersonID DeliveryMethodID DeliveryCityID
        PostalCityID CreditLimit AccountOpenedDate StandardDiscountPercentage IsStatementSent
        IsOnCreditHold PaymentDays PhoneNumber FaxNumber DeliveryRun RunPosition WebsiteURL
        DeliveryAddressLine1 DeliveryAddressLine2 DeliveryPostalCode DeliveryLocation
        PostalAddressLine1 PostalAddressLine2 PostalPostalCode LastEditedBy ValidFrom ValidTo
    """),
    version_time="ValidFrom",
    by_month=False,
)
CUSTOMER_CATEGORY = Feed(
    name="sales_customer_category",
    folder="csv/sales.customercategories",
    years=("2013",),
    fields=_names(
        "CustomerCategoryID CustomerCategoryName LastEditedBy ValidFrom ValidTo"
    ),
    version_time="ValidFrom",
    by_month=False,
)
INVOICE = Feed(
    name="sales_invoice",
    folder="csv/sales.invoices",
    years=("2013", "2016"),
    fields=_names("""
        InvoiceID CustomerID BillToCustomerID OrderID DeliveryMethodID ContactPersonID
        AccountsPersonID SalespersonPersonID PackedByPersonID InvoiceDate
        CustomerPurchaseOrderNumber IsCreditNote CreditNoteReason Comments DeliveryInstructions
        InternalComments TotalDryItems TotalChillerItems DeliveryRun RunPosition
        ReturnedDeliveryData ConfirmedDeliveryTime ConfirmedReceivedBy LastEditedBy LastEditedWhen
    """),
    version_time="LastEditedWhen",
)
INVOICE_LINE = Feed(
    name="sales_invoice_line",
    folder="csv/sales.invoicelines",
    years=("2013", "2016"),
    fields=_names("""
        InvoiceLineID InvoiceID StockItemID Description PackageTypeID Quantity UnitPrice TaxRate
        TaxAmount LineProfit ExtendedPrice LastEditedBy LastEditedWhen
    """),
    version_time="LastEditedWhen",
)
STOCK_GROUP = Feed(
    name="warehouse_stock_group",
    folder="csv/warehouse.stockgroups",
    years=("2013",),
    fields=_names("StockGroupID StockGroupName LastEditedBy"),
    by_month=False,
)
STOCK_ITEM = Feed(
    name="warehouse_stock_item",
    folder="csv/warehouse.stockitem",
    years=("2013",),
    fields=_names("""
        StockItemID StockItemName SupplierID ColorID UnitPackageID OuterPackageID Brand Size
        LeadTimeDays QuantityPerOuter IsChillerStock Barcode TaxRate UnitPrice
        RecommendedRetailPrice TypicalWeightPerUnit MarketingComments InternalComments Photo
        CustomFields Tags SearchDetails LastEditedBy ValidFrom ValidTo
    """),
    version_time="ValidFrom",
    by_month=False,
)
STOCK_ITEM_GROUP = Feed(
    name="warehouse_stock_item_stock_group",
    folder="csv/warehouse.stockitemstockgroups",
    years=("2013",),
    fields=_names(
        "StockItemStockGroupID StockItemID StockGroupID LastEditedBy LastEditedWhen"
    ),
    version_time="LastEditedWhen",
    by_month=False,
)

FEEDS = (
    CUSTOMER,
    CUSTOMER_CATEGORY,
    INVOICE,
    INVOICE_LINE,
    STOCK_GROUP,
    STOCK_ITEM,
    STOCK_ITEM_GROUP,
)
