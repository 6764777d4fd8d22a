"""Staging: flatten order documents into seven flat tables.

Each function maps a DataFrame of (valid) documents to one staging table. The
plans are projections and generators only, so staging never shuffles. When the
input carries ``batch_id`` it is kept as the first column, which lets one pass
stage many landed batches at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions import from_epoch_ms, money
from dimforge.operators.reshape import last_child, unnest, unpivot_structs

ADDRESS_TAGS = ("invoiceAddress", "shipmentAddress")
# Columns passed through to every staging table when the documents carry them:
# the landing batch and the source document's modification time.
CARRIED = ("batch_id", "SourceLastModified")


def _carry(docs: DataFrame) -> list[Column]:
    return [F.col(c) for c in CARRIED if c in docs.columns]


def stage_orders(docs: DataFrame) -> DataFrame:
    """One order header row per document."""
    return docs.select(
        *_carry(docs),
        F.col("id").alias("OrderId"),
        F.col("orderNumber").alias("OrderNumber"),
        F.col("warehouseId").alias("WarehouseId"),
        from_epoch_ms("orderDate").alias("OrderDate"),
        from_epoch_ms("lastModifiedDate").alias("LastModifiedDate"),
        F.col("status").alias("OrderStatus"),
        F.col("deliveryType").alias("DeliveryType"),
        F.col("commercial").alias("IsCommercial"),
        F.col("customerId").alias("CustomerId"),
        money("totalPrice").alias("TotalPrice"),
        money("totalDiscount").alias("TotalDiscount"),
        F.col("currencyCode").alias("CurrencyCode"),
        F.col("fastDelivery").alias("IsFastDelivery"),
        F.col("giftBoxRequested").alias("IsGiftBoxRequest"),
    )


def stage_order_lines(docs: DataFrame) -> DataFrame:
    """One row per discount detail of every line; line and order values repeat on each detail.

    A line without details and a document without lines give no row.
    """
    carried = [c for c in CARRIED if c in docs.columns]
    lines = unnest(docs, "lines", "line", [*carried, "id", "orderDate"])
    details = unnest(lines, "line.discountDetails", "detail", [*carried, "id", "orderDate", "line"])
    return details.select(
        *_carry(docs),
        F.col("id").alias("OrderId"),
        F.col("line.id").alias("OrderLineId"),
        F.col("line.merchantId").alias("MerchantId"),
        from_epoch_ms("orderDate").alias("OrderDate"),
        F.col("line.productCode").alias("ProductCode"),
        F.col("line.quantity").alias("Quantity"),
        money("line.price").alias("UnitPrice"),
        money("detail.lineItemPrice").alias("lineItemPrice"),
        money("detail.lineItemDiscount").alias("lineItemDiscount"),
        money("detail.lineItemTyDiscount").alias("lineItemTyDiscount"),
        F.col("line.currencyCode").alias("CurrencyCode"),
        F.col("line.salesCampaignId").alias("SalesCampaignId"),
        money("line.vatBaseAmount").alias("VatBaseAmount"),
        F.col("line.orderLineItemStatusName").alias("OrderLineItemStatusName"),
    )


def stage_products(docs: DataFrame) -> DataFrame:
    """One product row per order line, with or without discount details."""
    lines = unnest(docs, "lines", "line", [c for c in CARRIED if c in docs.columns])
    return lines.select(
        *_carry(docs),
        F.col("line.productCode").alias("ProductCode"),
        F.col("line.sku").alias("ProductSku"),
        F.col("line.barcode").alias("ProductBarcode"),
        money("line.price").alias("Price"),
        F.col("line.productSize").alias("ProductSize"),
        F.col("line.productColor").alias("ProductColor"),
        F.col("line.productOrigin").alias("ProductOrigin"),
        money("line.amount").alias("Amount"),
    )


def stage_customers(docs: DataFrame) -> DataFrame:
    """One customer row per document, with the invoice address phone."""
    return docs.select(
        *_carry(docs),
        F.col("customerId").alias("CustomerId"),
        F.col("customerFirstName").alias("CustomerFirstName"),
        F.col("customerLastName").alias("CustomerLastName"),
        F.col("customerEmail").alias("CustomerEmail"),
        F.col("invoiceAddress.phone").alias("PhoneNumber"),
        F.col("tcIdentityNumber").alias("TcIdentityNumber"),
        F.col("taxNumber").alias("TaxNumber"),
    )


def stage_package_history(docs: DataFrame) -> DataFrame:
    """One row per package status event, tagged with the product of the document's last line."""
    events = docs.select(
        *_carry(docs),
        F.col("id"),
        last_child("lines", "productCode").alias("ProductCode"),
        F.explode("packageHistories").alias("event"),
    )
    return events.select(
        *_carry(docs),
        F.col("id").alias("OrderId"),
        F.col("ProductCode"),
        F.col("event.status").alias("Status"),
        from_epoch_ms("event.createdDate").alias("CreatedDate"),
    )


def stage_addresses(docs: DataFrame) -> DataFrame:
    """Two tagged rows per document: the invoice and the shipment address."""
    carried = [c for c in CARRIED if c in docs.columns]
    rows = unpivot_structs(docs, ADDRESS_TAGS, "tag", "address", [*carried, "id", "customerId"])
    return rows.select(
        *_carry(docs),
        F.col("address.id").alias("Id"),
        F.col("id").alias("OrderId"),
        F.col("customerId").alias("CustomerId"),
        F.col("tag").alias("OrderAddressType"),
        F.col("address.company").alias("Company"),
        F.col("address.address1").alias("Address1"),
        F.col("address.address2").alias("Address2"),
        F.col("address.cityCode").alias("CityCode"),
        F.col("address.city").alias("City"),
        F.col("address.districtId").alias("DistrictId"),
        F.col("address.district").alias("District"),
        F.col("address.postalCode").alias("PostalCode"),
        F.col("address.countryCode").alias("CountryCode"),
        F.col("address.fullAddress").alias("FullAddress"),
        F.col("address.neighborhoodId").alias("NeighborhoodId"),
        F.col("address.neighborhood").alias("Neighborhood"),
    )


def stage_shipments(docs: DataFrame, compat: bool = False) -> DataFrame:
    """One shipment row per document with cargo data and six delivery timestamps.

    ``compat=True`` fills the estimated delivery end from the start date (the
    legacy rule); by default the end date is read.
    """
    end_source = "estimatedDeliveryStartDate" if compat else "estimatedDeliveryEndDate"
    return docs.select(
        *_carry(docs),
        F.col("shipmentAddress.id").alias("ShipmentAddressId"),
        F.col("id").alias("OrderId"),
        F.col("customerId").alias("CustomerId"),
        F.col("cargoProviderName").alias("CargoProviderName"),
        F.col("cargoTrackingNumber").alias("CargoTrackingNumber"),
        F.col("shipmentPackageStatus").alias("ShipmentPackageStatus"),
        F.col("deliveryAddressType").alias("DeliveryAddressType"),
        F.col("cargoTrackingLink").alias("CargoTrackingLink"),
        from_epoch_ms("agreedDeliveryDate").alias("AgreedDeliveryDate"),
        from_epoch_ms("originShipmentDate").alias("OriginShipmentDate"),
        from_epoch_ms("estimatedDeliveryStartDate").alias("EstimatedDeliveryStartDate"),
        from_epoch_ms(end_source).alias("EstimatedDeliveryEndDate"),
        from_epoch_ms("agreedDeliveryExtensionStartDate").alias(
            "AgreedDeliveryExtensionStartDate"
        ),
        from_epoch_ms("agreedDeliveryExtensionEndDate").alias(
            "AgreedDeliveryExtensionEndDate"
        ),
    )


# Staging table name -> staging function, in load order.
STAGING_TABLES = {
    "Orders": stage_orders,
    "OrderLines": stage_order_lines,
    "Product": stage_products,
    "Customers": stage_customers,
    "OrderPackageHistory": stage_package_history,
    "OrderAddress": stage_addresses,
    "Shipment": stage_shipments,
}
