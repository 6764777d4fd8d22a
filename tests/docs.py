"""Builders for small order documents used by the tests.

All names, e-mails and phone numbers here are made up for the tests.
"""

from __future__ import annotations

import copy
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from dimforge.schemas import document_schema

BASE_ADDRESS = {
    "id": 900001, "city": "İstanbul", "phone": "+90 (555) 010 2030", "company": "", "address1": "Çiçek Sk. 1",
    "address2": "", "cityCode": 34, "district": "Kadıköy", "fullName": "Ayşe Test", "lastName": "Test",
    "firstName": "Ayşe", "districtId": 1201, "postalCode": "01234", "countryCode": "TR",
    "fullAddress": "Çiçek Sk. 1 Kadıköy", "neighborhood": "Moda", "neighborhoodId": 5001,
}


def line(line_id, product=700, qty=1, price=19.99, vat=3.0, details=None, **extra):
    out = {
        "id": line_id, "sku": f"SKU{product}", "price": price, "amount": price, "barcode": f"B{product}",
        "discount": 0.0, "quantity": qty, "merchantId": 42, "tyDiscount": 0.0, "merchantSku": "m",
        "productCode": product, "productName": "p", "productSize": "M", "currencyCode": "TRY",
        "productColor": "red", "productOrigin": "TR", "vatBaseAmount": vat,
        "discountDetails": details if details is not None else [
            {"lineItemPrice": price, "lineItemDiscount": 0.0, "lineItemTyDiscount": 0.0}
        ],
        "salesCampaignId": None, "orderLineItemStatusName": "Created",
    }
    out.update(extra)
    return out


_DEFAULT = object()


def document(order_id, lines=_DEFAULT, lmd=1728549812000, order_date=1728549812000, **extra):
    doc = {
        "id": order_id, "orderNumber": f"0{order_id}", "customerId": 5000000001, "warehouseId": 31001,
        "timeSlotId": 0, "status": "Created", "orderDate": order_date, "lastModifiedDate": lmd,
        "currencyCode": "TRY", "deliveryType": "standard", "commercial": False, "fastDelivery": False,
        "fastDeliveryType": "", "giftBoxRequested": False, "micro": False, "groupDeal": False,
        "deliveredByService": False, "agreedDeliveryDateExtendible": False, "customerFirstName": "Ayşe",
        "customerLastName": "Test", "customerEmail": "ayse@example.test", "tcIdentityNumber": "",
        "taxNumber": None, "totalPrice": 19.99, "totalDiscount": 0.0, "grossAmount": 19.99,
        "totalTyDiscount": 0.0, "cargoProviderName": "Carrier", "cargoTrackingNumber": None,
        "cargoTrackingLink": "", "deliveryAddressType": "Shipment", "shipmentPackageStatus": "Created",
        "scheduledDeliveryStoreId": None, "agreedDeliveryDate": 1728950000000, "originShipmentDate": 1728600000000,
        "estimatedDeliveryStartDate": 1728700000000, "estimatedDeliveryEndDate": 1728800000000,
        "extendedAgreedDeliveryDate": 0, "agreedDeliveryExtensionStartDate": 0, "agreedDeliveryExtensionEndDate": 0,
        "invoiceAddress": copy.deepcopy(BASE_ADDRESS),
        "shipmentAddress": dict(copy.deepcopy(BASE_ADDRESS), id=900002, phone=None),
        "lines": [line(1)] if lines is _DEFAULT else lines,
        "packageHistories": [{"status": "Created", "createdDate": order_date}, {"status": "Picking", "createdDate": order_date + 1000}],
    }
    doc.update(extra)
    return doc


def landed(spark: SparkSession, docs_by_batch: list[tuple[int, dict]]) -> DataFrame:
    """Landed documents with batch_id and received_at, typed as the landed table."""
    schema = StructType(
        [StructField("batch_id", LongType(), True), StructField("received_at", TimestampType(), True)]
        + document_schema().fields
    )
    names = [f.name for f in document_schema().fields]
    rows = []
    for i, (batch, doc) in enumerate(docs_by_batch):
        rows.append([batch, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i)] + [_typed(doc.get(n)) for n in names])
    return spark.createDataFrame(rows, schema)


def _typed(v):
    if isinstance(v, dict):
        return {k: _typed(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_typed(x) for x in v]
    return v
