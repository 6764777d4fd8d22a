"""Declared schemas of the order document and of the staging and warehouse tables.

The order document is a nested record: a header, two addresses, a list of lines
(each with a list of discount details) and a package status history. Landed
documents carry two more columns, ``batch_id`` and ``received_at``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(18, 2)


def _fields(spec: list[tuple[str, DataType]]) -> list[StructField]:
    return [StructField(name, dtype, True) for name, dtype in spec]


def address_schema() -> StructType:
    return StructType(
        _fields(
            [
                ("id", LongType()),
                ("city", StringType()),
                ("phone", StringType()),
                ("company", StringType()),
                ("address1", StringType()),
                ("address2", StringType()),
                ("cityCode", LongType()),
                ("district", StringType()),
                ("fullName", StringType()),
                ("lastName", StringType()),
                ("firstName", StringType()),
                ("districtId", LongType()),
                ("postalCode", StringType()),
                ("countryCode", StringType()),
                ("fullAddress", StringType()),
                ("neighborhood", StringType()),
                ("neighborhoodId", LongType()),
            ]
        )
    )


def detail_schema(money: DataType) -> StructType:
    return StructType(
        _fields(
            [
                ("lineItemPrice", money),
                ("lineItemDiscount", money),
                ("lineItemTyDiscount", money),
            ]
        )
    )


def line_schema(money: DataType) -> StructType:
    return StructType(
        _fields(
            [
                ("id", LongType()),
                ("sku", StringType()),
                ("price", money),
                ("amount", money),
                ("barcode", StringType()),
                ("discount", money),
                ("quantity", LongType()),
                ("merchantId", LongType()),
                ("tyDiscount", money),
                ("merchantSku", StringType()),
                ("productCode", LongType()),
                ("productName", StringType()),
                ("productSize", StringType()),
                ("currencyCode", StringType()),
                ("productColor", StringType()),
                ("productOrigin", StringType()),
                ("vatBaseAmount", money),
                ("discountDetails", ArrayType(detail_schema(money), True)),
                ("salesCampaignId", LongType()),
                ("orderLineItemStatusName", StringType()),
            ]
        )
    )


def history_schema() -> StructType:
    return StructType(_fields([("status", StringType()), ("createdDate", LongType())]))


# Header fields of the document, in landed-table order.
HEADER_FIELDS: list[tuple[str, str]] = [
    ("id", "long"),
    ("orderNumber", "string"),
    ("customerId", "long"),
    ("warehouseId", "long"),
    ("timeSlotId", "long"),
    ("status", "string"),
    ("orderDate", "long"),
    ("lastModifiedDate", "long"),
    ("currencyCode", "string"),
    ("deliveryType", "string"),
    ("commercial", "boolean"),
    ("fastDelivery", "boolean"),
    ("fastDeliveryType", "string"),
    ("giftBoxRequested", "boolean"),
    ("micro", "boolean"),
    ("groupDeal", "boolean"),
    ("deliveredByService", "boolean"),
    ("agreedDeliveryDateExtendible", "boolean"),
    ("customerFirstName", "string"),
    ("customerLastName", "string"),
    ("customerEmail", "string"),
    ("tcIdentityNumber", "string"),
    ("taxNumber", "string"),
    ("totalPrice", "money"),
    ("totalDiscount", "money"),
    ("grossAmount", "money"),
    ("totalTyDiscount", "money"),
    ("cargoProviderName", "string"),
    ("cargoTrackingNumber", "string"),
    ("cargoTrackingLink", "string"),
    ("deliveryAddressType", "string"),
    ("shipmentPackageStatus", "string"),
    ("scheduledDeliveryStoreId", "string"),
    ("agreedDeliveryDate", "long"),
    ("originShipmentDate", "long"),
    ("estimatedDeliveryStartDate", "long"),
    ("estimatedDeliveryEndDate", "long"),
    ("extendedAgreedDeliveryDate", "long"),
    ("agreedDeliveryExtensionStartDate", "long"),
    ("agreedDeliveryExtensionEndDate", "long"),
]


def document_schema(money: DataType = DoubleType()) -> StructType:
    """Schema of one order document.

    Landed parquet documents carry money as doubles; documents parsed from the
    JSON feed carry it as ``decimal(18,2)`` so that a third decimal is rounded
    half-up from the digits as written.
    """
    scalar = {
        "long": LongType(),
        "string": StringType(),
        "boolean": BooleanType(),
        "money": money,
    }
    fields = [StructField(n, scalar[t], True) for n, t in HEADER_FIELDS]
    fields += [
        StructField("invoiceAddress", address_schema(), True),
        StructField("shipmentAddress", address_schema(), True),
        StructField("lines", ArrayType(line_schema(money), True), True),
        StructField("packageHistories", ArrayType(history_schema(), True), True),
    ]
    return StructType(fields)


# ---------------------------------------------------------------------------
# Staging and warehouse tables: (column, type) in order.

ORDERS_COLUMNS = [
    ("OrderId", "bigint"),
    ("OrderNumber", "string"),
    ("WarehouseId", "bigint"),
    ("OrderDate", "timestamp_ntz"),
    ("LastModifiedDate", "timestamp_ntz"),
    ("OrderStatus", "string"),
    ("DeliveryType", "string"),
    ("IsCommercial", "boolean"),
    ("CustomerId", "bigint"),
    ("TotalPrice", "decimal(18,2)"),
    ("TotalDiscount", "decimal(18,2)"),
    ("CurrencyCode", "string"),
    ("IsFastDelivery", "boolean"),
    ("IsGiftBoxRequest", "boolean"),
]

ORDER_LINES_COLUMNS = [
    ("OrderId", "bigint"),
    ("OrderLineId", "bigint"),
    ("MerchantId", "bigint"),
    ("OrderDate", "timestamp_ntz"),
    ("ProductCode", "bigint"),
    ("Quantity", "bigint"),
    ("UnitPrice", "decimal(18,2)"),
    ("lineItemPrice", "decimal(18,2)"),
    ("lineItemDiscount", "decimal(18,2)"),
    ("lineItemTyDiscount", "decimal(18,2)"),
    ("CurrencyCode", "string"),
    ("SalesCampaignId", "bigint"),
    ("VatBaseAmount", "decimal(18,2)"),
    ("OrderLineItemStatusName", "string"),
]

PRODUCT_COLUMNS = [
    ("ProductCode", "bigint"),
    ("ProductSku", "string"),
    ("ProductBarcode", "string"),
    ("Price", "decimal(18,2)"),
    ("ProductSize", "string"),
    ("ProductColor", "string"),
    ("ProductOrigin", "string"),
    ("Amount", "decimal(18,2)"),
]

CUSTOMERS_COLUMNS = [
    ("CustomerId", "bigint"),
    ("CustomerFirstName", "string"),
    ("CustomerLastName", "string"),
    ("CustomerEmail", "string"),
    ("PhoneNumber", "string"),
    ("TcIdentityNumber", "string"),
    ("TaxNumber", "string"),
]

PACKAGE_HISTORY_COLUMNS = [
    ("OrderId", "bigint"),
    ("ProductCode", "bigint"),
    ("Status", "string"),
    ("CreatedDate", "timestamp_ntz"),
]

ADDRESS_COLUMNS = [
    ("Id", "bigint"),
    ("OrderId", "bigint"),
    ("CustomerId", "bigint"),
    ("OrderAddressType", "string"),
    ("Company", "string"),
    ("Address1", "string"),
    ("Address2", "string"),
    ("CityCode", "bigint"),
    ("City", "string"),
    ("DistrictId", "bigint"),
    ("District", "string"),
    ("PostalCode", "string"),
    ("CountryCode", "string"),
    ("FullAddress", "string"),
    ("NeighborhoodId", "bigint"),
    ("Neighborhood", "string"),
]

SHIPMENT_COLUMNS = [
    ("ShipmentAddressId", "bigint"),
    ("OrderId", "bigint"),
    ("CustomerId", "bigint"),
    ("CargoProviderName", "string"),
    ("CargoTrackingNumber", "string"),
    ("ShipmentPackageStatus", "string"),
    ("DeliveryAddressType", "string"),
    ("CargoTrackingLink", "string"),
    ("AgreedDeliveryDate", "timestamp_ntz"),
    ("OriginShipmentDate", "timestamp_ntz"),
    ("EstimatedDeliveryStartDate", "timestamp_ntz"),
    ("EstimatedDeliveryEndDate", "timestamp_ntz"),
    ("AgreedDeliveryExtensionStartDate", "timestamp_ntz"),
    ("AgreedDeliveryExtensionEndDate", "timestamp_ntz"),
]

FACT_ORDER_LINES_COLUMNS = [
    ("OrderDate", "date"),
    ("OrderId", "bigint"),
    ("OrderLineId", "bigint"),
    ("MerchantId", "bigint"),
    ("ProductCode", "bigint"),
    ("CurrencyCode", "string"),
    ("UnitPrice", "decimal(18,2)"),
    ("OrderLineTotalQuantity", "bigint"),
    ("OrderLineTotalItemPrice", "decimal(38,2)"),
    ("OrderLineTotalItemDiscount", "decimal(38,2)"),
    ("OrderLineTotalItemTyDiscount", "decimal(38,2)"),
    ("OrderLineTotalAmountWoVat", "decimal(38,2)"),
    ("OrderLineTotalAmountVat", "decimal(38,2)"),
    ("OrderLineTotalVatBaseAmount", "decimal(38,2)"),
    ("OrderLineItemTax", "decimal(38,2)"),
    ("SalesCampaignId", "bigint"),
    ("OrderLineItemStatusName", "string"),
]


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL string for ``spark.createDataFrame`` or ``DataFrame.to`` from a column list."""
    return ", ".join(f"`{n}` {t}" for n, t in columns)


def column_names(columns: list[tuple[str, str]]) -> list[str]:
    return [n for n, _ in columns]
